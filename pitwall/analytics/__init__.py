"""Reports on seasons, careers, laps, pit stops and teammates."""
