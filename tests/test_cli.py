"""Command-line arguments: every reconcile input is required and dates take either form."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline.cli import parser

BASE = ["reconcile", "--system-dir", "s", "--bank-dir", "b", "--state-dir", "x", "--reports-dir", "r"]


def test_dates_in_either_form():
    args = parser().parse_args(BASE + ["--from", "2024/11/01", "--to", "2024-11-02"])
    assert (args.start, args.end) == (dt.date(2024, 11, 1), dt.date(2024, 11, 2))


@pytest.mark.parametrize("missing", ["--system-dir", "--bank-dir", "--from", "--to"])
def test_required(missing):
    argv = BASE + ["--from", "2024-11-01", "--to", "2024-11-02"]
    i = argv.index(missing)
    del argv[i:i + 2]
    with pytest.raises(SystemExit):
        parser().parse_args(argv)


def test_bad_date_is_refused():
    with pytest.raises(SystemExit):
        parser().parse_args(BASE + ["--from", "01-11-2024", "--to", "2024-11-02"])


def test_compact_arguments():
    args = parser().parse_args(["compact", "--state-dir", "s"])
    assert (args.command, args.state_dir, args.table) == ("compact", "s", "match_map")
