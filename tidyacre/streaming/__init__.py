"""Streaming jobs that incrementally update result tables as new source files arrive.

Each run processes all available files and then stops, so data freshness depends on the schedule.
Rerunning with the same `output` resumes from the checkpoint without dropping or duplicating rows.
No job uses a watermark, because sales can arrive up to ten months late and must still be counted.
"""
