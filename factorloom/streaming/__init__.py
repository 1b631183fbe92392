"""Streaming jobs that process the vendor's feeds as files arrive.

Rows can arrive years late and must not be dropped, so no job uses a watermark. Every job resumes
from its checkpoint without data loss or duplicates.
"""
