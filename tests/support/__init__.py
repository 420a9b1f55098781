"""Test table builders and slow but simple reference implementations of the jobs."""
