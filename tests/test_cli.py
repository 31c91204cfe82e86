"""End-to-end CLI tests, from populating an empty store to running a search."""

import json

import pytest

from railspark import read_table
from railspark.cli import main
from railspark.sources import logs
from railspark.sources.ledger import Ledger


def run(*arguments):
    main([str(argument) for argument in arguments])


def test_load_seed_export_and_search(spark, tmp_path, capsys):
    (tmp_path / "maps").mkdir()
    features = [{"properties": {"name": name}} for name in ("East", "West")]
    (tmp_path / "maps" / "map.json").write_text(json.dumps({"features": features}))
    store_args = ("--store", tmp_path / "store")
    as_of_args = ("--as-of", "2031-03-09T00:00")

    run("load-stations", tmp_path / "maps", *store_args)
    run("seed", "--travels", 20, "--accounts", 5, *store_args, *as_of_args)
    run("purge", "--before", "2031-03-09T02:30", *store_args)
    run("export", tmp_path / "shop", *store_args)
    run("query", "travel_list", tmp_path / "shop", "--out", tmp_path / "travels")
    assert spark.read.parquet(str(tmp_path / "travels")).count() == 18

    run("search", tmp_path / "shop", "east", "WEST", "2031-03-09", *as_of_args)
    assert "|East" in capsys.readouterr().out
    run("partition", *store_args)
    run("search", *store_args, "east", "WEST", "2031-03-09", *as_of_args)
    assert "|East" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="SAME_STATION"):
        run("search", tmp_path / "shop", "east", "East", "2031-03-09", *as_of_args)


def test_stream_skips_events_already_applied_by_batch_job(
    spark, messy, tmp_path, open_store
):
    log_df = read_table(spark, messy, "booking_request")
    log_df.write.parquet(str(tmp_path / "inbox"))
    store_args = ("--store", tmp_path / "store")
    run("apply", "reserve_seats", messy, "--source", messy, *store_args)
    run("stream", "reserve_seats", tmp_path / "inbox", "--finish", *store_args)
    assert (
        Ledger(open_store(), logs.HOLD).outcomes().count()
        == logs.HOLD.entries(log_df).count()
    )


def test_list_prints_every_query_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80
    assert all(line.endswith(".") for line in lines)
