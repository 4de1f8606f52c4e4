"""Test the CLI against a home folder of synthetic tables."""

import inspect
import json
import re

import pytest

from ardoise.cli import build_parser, main
from ardoise.cli.commands import COMMANDS
from tests.made_up import (
    SECRET,
    make_place_details,
    make_place_json,
    make_erase_call,
    item,
    page,
    results,
    review,
    search,
)


@pytest.fixture
def run(spark, tables, capsys, monkeypatch):
    response_body = make_place_json(
        "p",
        "Le Bar",
        delivery=True,
        reviews=[review("Quentin", "Bof"), review("Ada", "Exquis")],
    )
    inputs = tables(
        result_pages=[page(results(item("Bar", "37000 Tours", description="Vins")))],
        place_searches=[search("Bar 37000 Tours", ["p"])],
        place_details=[make_place_details("p", response_body)],
        service_calls=[make_erase_call("Quentin", "Bof")],
        etab=[{"nom": "Ancien", "google_place_id": "places/old", "rating": 3.5}],
    )
    monkeypatch.setenv("ARDOISE_SECRET", SECRET)

    def run_command(command, *arguments):
        main([command, inputs.folder, *map(str, arguments)])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_ingestion_to_queries(spark, run, tmp_path):
    assert json.loads(run("init"))["etab"] == 1
    metrics = json.loads(run("refresh"))
    assert (
        metrics["acquire"]["landed"],
        metrics["load"]["inserted_reviews"],
        metrics["erase"]["deleted"],
    ) == (2, 2, 1)

    run("list", "--skip", 1, "--output", tmp_path / "page")
    (new_row,) = spark.read.parquet(str(tmp_path / "page")).collect()
    assert (new_row.nom, new_row.rating) == ("Le Bar", 3.5)
    assert "Vins" in run("show", "detail", new_row.id_etab)
    reviews = run("show", "reviews", new_row.id_etab)
    assert "Exquis" in reviews and "Bof" not in reviews

    # Queries read the landed records and the live store without modifying either.
    assert "API_google" in run("query", "lake_inventory")
    assert "Le Bar" in run("query", "upsert_establishments")
    assert "3.5" in run("list", "--skip", 1)
    assert json.loads(run("superseded")) == []


def test_stream_resumes_from_checkpoint(run, tmp_path):
    first, second = (
        json.loads(run("stream", "listings", "--store", tmp_path / "own"))
        for _ in range(2)
    )
    assert first == second == {"store_version": 1}


def test_load_requires_init_when_home_folder_has_tables(run):
    with pytest.raises(SystemExit, match="init.*tombstone"):
        run("load")


@pytest.mark.parametrize("name", COMMANDS)
def test_command_signature_matches_declared_options(name):
    handler, options = COMMANDS[name]
    positional = [
        settings.get("choices", ["1" if settings.get("type") is int else "2025-01-01"])[
            0
        ]
        for flag, settings in options.items()
        if not flag.startswith("-")
    ]
    parsed = vars(build_parser().parse_args([name, "home", *positional]))
    command_params = parsed.keys() - {"command", "home", "raw", "store", "output"}
    assert inspect.signature(handler).parameters.keys() == {"at", *command_params}
