"""Create the vault and load it from exports."""
