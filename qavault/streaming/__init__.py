"""Structured Streaming jobs that keep warehouse tables up to date.

Data can arrive weeks late and must never be dropped, so no watermarks are used. Unbounded state is
therefore kept in warehouse tables rather than in the executors' state stores.
"""
