"""Test loading stations from synthetic GeoJSON files, including malformed ones."""

import json

from railspark.jobs.stations import UNREADABLE_FILES, load_station_folder
from railspark.queries.upkeep import load_stations
from railspark.sources.geojson import parse_map_files
from tests.support.tables import (
    assert_same_rows,
    index_by,
    load,
    only,
    collect_rows,
    write_tables,
)


def make_feature_collection(*names, **options):
    return json.dumps(
        {"features": [{"properties": {"name": name}} for name in names]}, **options
    )


VALID_GEOJSON = make_feature_collection("A")
NEAR_DUPLICATE_NAMES = ["Żar", "Z\u0307ar", "żar", "Żar ", "Żar🚆"]
FEATURE = {"properties": {"name": "A"}}
EDGE_CASE_FEATURES = [
    None,
    5,
    [{"properties": {"name": "nested"}}],
    json.dumps({"properties": {"name": "quoted"}}),
    {"properties": None},
    {"properties": [{"name": "listed"}]},
    {"properties": json.dumps({"name": "quoted"})},
    {"Properties": {"name": "cased"}, "geometry": {"name": "elsewhere"}},
]
VALID_DOCUMENTS = {
    VALID_GEOJSON: ["A"],
    f" \n{VALID_GEOJSON}\r\n": ["A"],
    make_feature_collection(*NEAR_DUPLICATE_NAMES): NEAR_DUPLICATE_NAMES,
    make_feature_collection("A", "A", "", " ", "7", 'a"\\\n', indent=2): [
        "A",
        " ",
        "7",
        'a"\\\n',
    ],
    make_feature_collection(None, 7, 1.5, True, ["B"], {"en": "B"}, "A"): ["A"],
    json.dumps({"features": [*EDGE_CASE_FEATURES, FEATURE]}): ["A"],
    json.dumps({"features": FEATURE}): [],
    json.dumps({"features": json.dumps([FEATURE])}): [],
    '{"features": [{"id": 1, "id": 2, "properties": {"name": "B", "name": "A"}}]}': [
        "A"
    ],
    json.dumps({"features": [FEATURE | {"id": 10**50, "area": 1e308}]}): ["A"],
    '{"features": null}': [],
    "{}": [],
}
INVALID_DOCUMENTS = [
    *(VALID_GEOJSON[:length] for length in range(len(VALID_GEOJSON))),
    *(
        VALID_GEOJSON + suffix
        for suffix in (" x", "]", "}", ",", f",{VALID_GEOJSON}", VALID_GEOJSON)
    ),
    f"[{VALID_GEOJSON}]",
    VALID_GEOJSON.replace('"', "'"),
    json.dumps(VALID_GEOJSON),
    "null",
    "7",
    "<html>",
    None,
]


def test_extracts_only_string_names_from_well_formed_objects(spark):
    bodies = [*VALID_DOCUMENTS, *INVALID_DOCUMENTS]
    files = spark.createDataFrame(
        [(repr(b), b) for b in bodies], "file_name string, body string"
    )
    parsed = index_by(collect_rows(parse_map_files(files)), "file_name")
    for body in bodies:
        assert (parsed[repr(body)]["names"] or []) == VALID_DOCUMENTS.get(
            body, []
        ), body
        assert (parsed[repr(body)]["reason"] is None) == (body in VALID_DOCUMENTS), body


def test_load_station_folder_is_idempotent(spark, tmp_path, open_store):
    maps_dir = tmp_path / "maps"
    (maps_dir / "north").mkdir(parents=True)
    multiline_json = make_feature_collection(
        "Old", "Łąka", indent=1, ensure_ascii=False
    )
    (maps_dir / "a.geojson").write_text(multiline_json, "utf-8")
    (maps_dir / "north" / "b.geojson").write_text(
        make_feature_collection("Łąka", "old")
    )
    (maps_dir / "cut.geojson").write_text(make_feature_collection("Lost")[:-2])
    (maps_dir / "latin.geojson").write_text(
        make_feature_collection("Mühle", ensure_ascii=False), "latin-1"
    )
    source = write_tables(tmp_path / "source", station=[(7, "Old", "Town")])

    for _ in range(2):
        store = open_store(source)
        load_station_folder(store, maps_dir)
        stations = sorted(store.read("station").collect())
        assert stations == [(7, "Old", "Town"), (8, "old", None), (9, "Łąka", None)]
        quarantined = sorted(
            file.file_name for file in store.read(UNREADABLE_FILES).collect()
        )
        assert [name.rpartition("/")[2] for name in quarantined] == [
            "cut.geojson",
            "latin.geojson",
        ]


def test_load_stations_from_file_table(spark, folder):
    names = set()
    for file in load(folder, "station_file"):
        try:
            features = json.loads(file["body"] or "").get("features", [])
        except ValueError:
            continue
        names.update(
            (feature.get("properties") or {}).get("name") for feature in features
        )
    existing = index_by(load(folder, "station"), "station_name")
    new_names = {
        name for name in names if name and isinstance(name, str)
    } - existing.keys()

    rows = collect_rows(load_stations(spark, folder))
    assert len(index_by(rows, "station_id")) == len(rows)
    assert_same_rows(
        [row for row in rows if not row["is_new"]],
        [s | {"is_new": False} for s in existing.values()],
    )
    assert_same_rows(
        only([row for row in rows if row["is_new"]], "station_name", "station_city"),
        [{"station_name": name, "station_city": None} for name in new_names],
    )
