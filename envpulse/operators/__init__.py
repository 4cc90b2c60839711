"""DataFrame -> DataFrame building blocks of the telemetry jobs."""
