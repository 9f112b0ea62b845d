"""Test reading CSV files from disk. The malformed lines are synthetic test data."""

import gzip
import shutil

import pytest

from tardywing import plans

HEADER = "year,month,day,dep_time,dep_delay,arr_time,arr_delay,carrier,origin,dest"


def make_csv_line(dep_delay: object) -> str:
    return f"2020,1,2,517,{dep_delay},830,2,A,B,C"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_report_export_has_header_and_is_sorted_by_month_nulls_last(
    spark, awkward_dir, tmp_path
):
    plans.monthly_pair_stats(spark, awkward_dir, str(tmp_path))

    (export_path,) = tmp_path.glob("reports/monthly_pair_stats/*.csv")
    header, *lines = export_path.read_text().splitlines()
    months = [float(line.split(",")[0] or "inf") for line in lines]
    assert header == "month,delay_category,num_flights,avg_delay"
    assert months == sorted(months) and months[-1] == float("inf")
