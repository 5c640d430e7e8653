"""Ingest of small hand-built inputs: every row is accepted or quarantined with a reason."""

import datetime as dt

import pytest

from meritgrid.session import runs_locally


def test_only_threads_of_this_process_count_as_local():
    assert runs_locally("local") and runs_locally("local[4]")
    assert not runs_locally("local-cluster[2,1,1024]") and not runs_locally("yarn")
