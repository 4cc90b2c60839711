"""Parameters of the monitoring jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from envpulse.functions.timeutil import as_utc, lookback_cutoff


@dataclass(frozen=True)
class Snapshot:
    """What a dashboard refresh looks at: an instant, a lookback and an optional sensor filter.

    ``cutoff`` is ``as_of`` minus the lookback, cut to the whole second; the
    slices keep everything at or after it with no upper bound.
    """

    as_of: datetime
    lookback_minutes: int = 10
    sensor_id: int | None = None

    @property
    def cutoff(self) -> datetime:
        return lookback_cutoff(self.as_of, self.lookback_minutes)

    @property
    def day_start(self) -> datetime:
        """Midnight UTC of the ``as_of`` day, the origin of the battery forecast's hour axis."""
        return as_utc(self.as_of).replace(hour=0, minute=0, second=0, microsecond=0)

    def for_sensor(self, sensor_id: int | None) -> "Snapshot":
        return Snapshot(self.as_of, self.lookback_minutes, sensor_id)

    @staticmethod
    def now(lookback_minutes: int = 10, sensor_id: int | None = None) -> "Snapshot":
        """A snapshot of the current moment, as a live dashboard refresh takes it."""
        return Snapshot(datetime.now(timezone.utc), lookback_minutes, sensor_id)


# The snapshot the scheduled monitoring jobs report on: 2026-03-02 08:00 UTC,
# the last ten minutes, and sensor 1000 for the single-sensor views.
REPORT = Snapshot(as_of=datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc), lookback_minutes=10, sensor_id=1000)
# The same snapshot with the sensor filter off (all sensors), as the whole-tab jobs show it.
FLEET_REPORT = REPORT.for_sensor(None)

# The window job's settings: one-minute windows, two minutes of allowed
# lateness, and the battery level below which a reading counts as a malfunction.
WINDOW_SIZE = "1 minute"
WATERMARK_SECONDS = 120
WATERMARK_DELAY = f"{WATERMARK_SECONDS} seconds"
LOW_BATTERY = 5.0

# The morning whose air is compared with past days, and the time up to which the
# first of two runs of the daily summary knows the stored rows.
MORNING = datetime(2026, 3, 2, 6, 0, tzinfo=timezone.utc)
FIRST_SUMMARY = datetime(2026, 2, 16, tzinfo=timezone.utc)
