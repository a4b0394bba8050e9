"""Tests for ingesting delivered files from the inbox table and from a directory tree."""

import re
import shutil

import pytest

from rigline.experiments.loggers import forward_fill_sensor
from rigline.functions.cells import UNREADABLE_COLUMN
from rigline.operators.ordered import series_by_line
from rigline.plans import intake


def test_strict_protocol_scan_error_includes_file_and_line(spark, fleet_dir):
    with pytest.raises(
        ValueError, match="file b.csv, data line 4: unreadable end_time 'late'"
    ):
        intake.scan_protocol(spark, fleet_dir, machine="odd rotary", strict=True)
