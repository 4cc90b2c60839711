"""Each job with a check SQL file (its expected result, stated in SQL) gives the same rows as DuckDB running it."""

from __future__ import annotations

import pathlib

import pytest

from envpulse.plans import dashboard, feed, history
from tests.compare import run_sql, sorted_rows

SQL_DIR = pathlib.Path(dashboard.__file__).parent
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Jobs whose float columns are sums or fits in different orders; compared to 9 significant digits,
# and to 7 for least-squares fits and correlations whose rounding differs more.
LOOSE = {"battery_depletion_forecast": 7, "metric_correlation": 7, "reading_correlation": 7}


def job(name: str):
    for module in (dashboard, history, feed):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_every_sql_file_has_a_job():
    for name in CASES:
        assert callable(job(name))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_check_sql(spark, name, scale):
    from tests.conftest import sf_dir

    data = sf_dir(scale)
    df = job(name)(spark, data)
    cols, expected = run_sql(data, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    digits = LOOSE.get(name, 9)
    assert sorted_rows(df.collect(), digits) == sorted_rows(expected, digits)
