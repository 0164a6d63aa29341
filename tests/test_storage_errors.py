"""Tests that storage I/O errors fail the task, so Spark retries it, and are never treated as corrupt data."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from fleetmart.sources import archives, parquet_files, task_files
from tests.builders import make_daily_csv, make_parquet_bytes, make_zip_bytes

MEMBER = dict.fromkeys([*archives.MEMBER_KEY_COLUMNS, "verdict"]) | {"position": 0}
ROW_GROUP = {"file_name": "a", "uri": "", "row_group": 0}
ARCHIVE = make_zip_bytes({"20190101.csv": make_daily_csv({})})
TRIPS = make_parquet_bytes({"vendorid": range(100)})


class FlakyFile(pa.BufferReader):
    """A valid in-memory file that simulates a storage outage after `reads_left` successful reads."""

    reads_left = 0

    def read_at(self, size, position):
        self.reads_left -= 1
        if self.reads_left < 0:
            raise OSError("connection reset")
        return super().read_at(size, position)


@pytest.mark.parametrize(
    ("content", "read"),
    [
        (ARCHIVE, lambda: archives._read_zip_directory("")[0][0]),
        (
            ARCHIVE,
            lambda: [*archives._read_archive_contents("", [MEMBER], 100)][-1]["verdict"]
            == archives.OK,
        ),
        (TRIPS, lambda: parquet_files._read_footer("")),
        (
            TRIPS,
            lambda: sum(
                map(
                    len,
                    parquet_files._read_row_group(ROW_GROUP, {"vendorid": pa.int64()}),
                )
            )
            == 100,
        ),
    ],
    ids=["directory", "member", "footer", "row group"],
)
def test_io_error_propagates_from_any_read(monkeypatch, content, read):
    def inject_failure_after(num_reads: int) -> FlakyFile:
        file = FlakyFile(content)
        file.reads_left = num_reads
        monkeypatch.setattr(
            task_files,
            "locate",
            lambda uri: (SimpleNamespace(open_input_file=lambda _: file), uri),
        )
        return file

    baseline_file = inject_failure_after(1000)
    assert read()
    for num_reads in range(1000 - baseline_file.reads_left):
        inject_failure_after(num_reads)
        with pytest.raises(OSError, match="connection reset"):
            read()
