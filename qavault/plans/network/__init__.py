"""Graph analyses of post links and user interactions."""
