"""Models trained on past seasons: outcomes, lap times, pit stops, race styles and anomalies."""
