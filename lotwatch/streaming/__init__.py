"""Structured Streaming jobs over the append-only price feed and arriving availability.

Each job reads its feed with ``readStream``, keeps exactly-once state in a checkpoint
folder and writes to a file table; ``trigger(availableNow=True)`` processes everything
available and stops, so the same code serves continuous and scheduled operation.
"""
