"""Incremental and streaming jobs: live position tracking, a live lap board and a checkpointed
incremental refresh of silver laps."""
