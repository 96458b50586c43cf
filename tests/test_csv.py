"""Tests for CSV ingestion from disk and the delivered_files table, using synthetic corrupt data."""

import csv
import random
import re

import pytest

from draftlake.errors import DataQualityError
from draftlake.jobs import datasets, imports, matches
from draftlake.jobs.inputs import Inputs
from draftlake.sources.csv_files import read_csv_records
from draftlake.sources.deliveries import ImportedFiles, delivered_records
from tests.awkward_tables import as_csv, make_ladder_game, make_pro_game
from tests.support import collect_sorted_rows, settings, make_input_table

PRO_HEADER = ["gameid", "league", "side", "position", "champion", "result"]
LADDER_HEADER = ["matchID", "teamID", "champion", "result"]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def save(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def make_delivered_files(spark, feed, *contents):
    files = [
        {"file_id": i, "feed": feed, "content": text} for i, text in enumerate(contents)
    ]
    return make_input_table(spark, "delivered_files", files)


def parse_files(files_df):
    return ImportedFiles.parse(delivered_records(files_df))


def test_import_from_disk_matches_import_from_table(
    spark, awkward_dir, store, tmp_path
):
    deliveries_df = (
        Inputs(spark, awkward_dir).table("delivered_files").filter("content != ''")
    )
    files = collect_sorted_rows(deliveries_df, "file_id", "feed", "content")
    for file_id, feed, content in files:
        save(tmp_path / "files" / f"{file_id:03}.{feed}", content)
    paths = {feed: str(tmp_path / "files" / f"*.{feed}") for _, feed, _ in files}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        from_files_df = imports.csv_full_import(
            spark, awkward_dir, store.folder.path, csv_files=paths
        )
    from_table_df = imports.csv_full_import(spark, awkward_dir).join(
        deliveries_df, "file_id", "semi"
    )
    remapped_rows = [
        (files[file_no - 1][0], *rest)
        for file_no, *rest in collect_sorted_rows(from_files_df)
    ]
    assert remapped_rows == collect_sorted_rows(from_table_df)
    records_df = store.read("records").filter("record_no > 0")
    assert (
        store.read("record_counts").groupBy().sum("records").first()[0]
        == records_df.count()
    )
    assert ('said "gg", left',) in collect_sorted_rows(
        records_df.selectExpr("values['notes'] AS notes")
    )
    with pytest.raises(DataQualityError):
        imports.csv_full_import(spark, awkward_dir, strict=True)


@pytest.mark.parametrize(
    ("line", "quarantine", "reason", "games"),
    [
        ('g0,North,Blue,top,Abrax,1,"left open', "rejected_files", "broken_quoting", 1),
        ('g0,North,Blue,top,Abrax,1,a "b\nc" d', "rejected_files", "broken_quoting", 1),
        ("g0,North,Blue,top,Abrax,W,", "malformed_records", "bad_value", 3),
        ("g0,North,Blue", "malformed_records", "field_count", 3),
    ],
)
def test_corrupt_input_is_quarantined_or_raises_in_strict_mode(
    spark, awkward_dir, store, tmp_path, line, quarantine, reason, games
):
    first_csv, second_csv, third_csv = (
        as_csv(make_pro_game(f"g{n}"), [*PRO_HEADER, "notes"]) for n in range(3)
    )
    corrupt_csv = f"{first_csv}{line}\n{second_csv.split(maxsplit=1)[1]}"
    paths = [
        save(tmp_path / "damaged.csv", corrupt_csv),
        save(tmp_path / "sound.csv", third_csv),
    ]
    assert (
        matches.pro_matches(
            spark, awkward_dir, store.folder.path, pro_csv=paths
        ).count()
        == games
    )
    ((path, actual_reason),) = collect_sorted_rows(
        store.read(quarantine), "file_path", "reason"
    )
    assert path.endswith("damaged.csv") and actual_reason == reason
    with pytest.raises(DataQualityError, match=reason):
        matches.pro_matches(spark, awkward_dir, strict=True, pro_csv=paths)


def test_build_dataset_quarantines_records_from_both_feeds(
    spark, awkward_dir, store, tmp_path
):
    pro_path = save(
        tmp_path / "pro.csv", as_csv(make_pro_game("g"), PRO_HEADER) + "short"
    )
    ladder_path = save(
        tmp_path / "eu.csv",
        as_csv(make_ladder_game("g"), LADDER_HEADER) + "h,x,Abrax,1",
    )
    csv_paths = {"pro_csv": pro_path, "ladder_csv": {"europe": ladder_path}}
    assert (
        datasets.build_dataset(
            spark, awkward_dir, store.folder.path, **csv_paths
        ).count()
        == 2
    )
    malformed_rows = collect_sorted_rows(
        store.read("malformed_records"), "feed", "reason"
    )
    assert malformed_rows == [("europe", "bad_value"), ("pro", "field_count")]
    assert datasets.build_pro_dataset(spark, awkward_dir, pro_csv=pro_path).count() == 1
    with pytest.raises(DataQualityError, match="bad_value"):
        matches.ladder_matches(
            spark, awkward_dir, strict=True, ladder_csv=csv_paths["ladder_csv"]
        )


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(3)

    def generate_field():
        return "".join(rng.choices('ab ,""\r\n\\é😀\0', k=rng.randrange(5))) or None

    def generate_record():
        return {
            "matchid": generate_field(),
            "champion": generate_field(),
            "x": generate_field(),
        }

    files = [[generate_record() for _ in range(20)] for _ in range(60)]
    files.append([{"matchid": '"\n,' * 200_000, "champion": "long"}])
    contents = [
        as_csv(rows, rng.sample([*LADDER_HEADER, "x"], 5), quoting=i % 2)
        for i, rows in enumerate(files)
    ]
    picks_df = parse_files(make_delivered_files(spark, "kr", *contents)).ladder_picks
    assert collect_sorted_rows(
        picks_df, "file_id", "line_no", "matchid", "champion"
    ) == [
        (file_id, line_no, row["matchid"], row["champion"])
        for file_id, rows in enumerate(files)
        for line_no, row in enumerate(rows, 1)
    ]


def test_rejected_files_are_quarantined_with_a_reason(spark):
    header = ",".join(LADDER_HEADER) + "\n"
    reason_by_content = {
        None: "no_content",
        "": "bad_header",
        "matchid,teamID,champion,result\n": "bad_header",
        "matchID,matchID,champion,result\n": "bad_header",
        header + 'g,100,"open,true\n': "broken_quoting",
        header + 'g,100,"closed" late,true\n': "broken_quoting",
        header + 'g,100,in "the" middle,true\n': "broken_quoting",
    }
    files_df = make_delivered_files(spark, "eu", *reason_by_content).union(
        make_delivered_files(spark, "br", header + "g,100,x,true")
    )
    imported = parse_files(files_df)
    assert imported.ladder_picks.isEmpty()
    assert collect_sorted_rows(
        imported.quarantine()["rejected_files"], "file_id", "feed", "reason"
    ) == [
        (0, "br", "unknown_feed"),
        *[
            (file_id, "eu", reason)
            for file_id, reason in enumerate(reason_by_content.values())
        ],
    ]


def test_malformed_records_are_quarantined_and_incomplete_ones_dropped(spark):
    lines = [
        ",".join(PRO_HEADER),
        "g,l,s,p,c,-128",
        "g,l,s,p,c,128",
        "g,l,s",
        "",
        'g,l,s,"",c,1',
        "g,l,s,,c,W",
        "g,l,s,p,c,007",
    ]
    imported = parse_files(make_delivered_files(spark, "pro", "\r\n".join(lines)))
    assert collect_sorted_rows(imported.pro_picks, "line_no", "result") == [
        (1, -128),
        (6, 7),
    ]
    assert collect_sorted_rows(
        imported.quarantine()["malformed_records"], "record_no", "reason", "record"
    ) == [
        (2, "bad_value", "g,l,s,p,c,128"),
        (3, "field_count", "g,l,s"),
        (5, "bad_value", "g,l,s,,c,W"),
    ]


def test_parser_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    text = as_csv(make_ladder_game("g"), LADDER_HEADER) + "short"
    paths = {region: save(tmp_path / f"{region}.csv", text) for region in ("kr", "na")}
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        parsed_df = ImportedFiles.parse(
            read_csv_records(spark, paths), keep=lambda df: df
        ).rows
        parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods over 8,000 bytes instead of JIT-compiling them.
    assert max(map(int, method_sizes)) < 7_000
    assert (
        collect_sorted_rows(parsed_df.filter("file_path IS NOT NULL"), "status")
        == [("field_count",)] * 2
    )
