"""Small input tables for tests. All data is synthetic, including the malformed JSON and lines."""

import json
import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.sources.inputs import SCHEMAS

EARLY = datetime(2026, 1, 5)
LATE = datetime(2026, 3, 1)
INSERT = "INSERT INTO public.tracking (persona_guid, slopes_and_lifts) VALUES ({}, {});"

_SCHEMAS = {
    **SCHEMAS,
    "saved_models": "model_id bigint, project_name string, task string, algorithm string,"
    " hyperparams string, vectors array<array<double>>, offsets array<double>",
    "model_deployments": "deployment_id bigint, model_id bigint",
}
_GENTLE = [0.2, 0.2, 0.2, 0.13, 0.1, 0]
_STEEP = [0.8, 0.8, 0.8, 0.4, 0.3, 0]
_AXES = [[0.6, 0.8, 0, 0, 0, 0], [0, 0, 0.8, -0.6, 0, 0]]
_MODELS = {
    "saved_models": [
        (
            1,
            "slope_cluster",
            "clustering",
            "kmeans",
            "{}",
            [_STEEP, _GENTLE, _GENTLE],
            [],
        ),
        (2, "slope_cluster", "clustering", "birch", "{}", [_GENTLE, [9] * 6], []),
        (3, "slope_reduction", "decomposition", "pca", "{}", _AXES, [-0.3, 0.1]),
        (
            4,
            "piste_habit",
            "regression",
            "linear",
            "{}",
            [[0.5, 0.4, 0.3, 0.2, -0.1]],
            [0.6],
        ),
    ],
    "model_deployments": [(5, 1), (1, 1), (2, 2), (3, 3), (4, 4)],
}


def write_input_parquet(path, name, rows):
    """Write tuples or dicts as a Parquet file with the schema of the input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(data_dir, **tables):
    """Write the given tables and four saved models to ``data_dir``; all other tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        write_input_parquet(
            data_dir / f"{name}.parquet", name, (_MODELS | tables).get(name, [])
        )
    return str(data_dir)


def slope(
    pid,
    region="A",
    difficulty="easy",
    colour="blue",
    height=100,
    length=1000,
    duration=2,
):
    """Build a slope item for a catalog document."""
    return {
        "pid": pid,
        "regionId": region,
        "slopetype": difficulty,
        "slopeType": colour,
        "name": {"it": f"Pista {pid}"},
        "duration": duration,
        "data": {
            "length": length,
            "height-difference": height,
            "altitude": {"start": 9, "end": 1},
        },
    }


def document(document_id, *items, name="pistebasis"):
    return document_id, name, json.dumps({"items": items})


def session(persona_guid, *slope_ids, uploaded=EARLY):
    segments = [
        {"id": str(pid), "type": "slope", "skiAreaId": str(pid % 3)}
        for pid in slope_ids
    ]
    return persona_guid, json.dumps(segments), uploaded


def make_piste(piste_id, rid, vertical_drop=100, length=1000, duration=5, **overrides):
    return {
        "id": piste_id,
        "rid": rid,
        "name": f"Piste {piste_id}",
        "altitude_from": 1000 + vertical_drop,
        "altitude_to": 1000,
        "length": length,
        "duration": duration,
        "slope_cat": "easy",
        "slope_type": "blue",
        "region_id": 1,
    } | overrides


def make_piste_csv_line(name="Alta", length="1200", rid="3000000000"):
    return f"1;{name};2000;1800;{length};;;;easy;;;{rid};7;1;5;blue;3;0"


def awkward():
    """Build tables with nulls, duplicates, ties, malformed data and skew (1/3 of rows on one key)."""
    return _make_edge_case_slopes() | _make_edge_case_pistes() | _make_edge_case_texts()


def _make_edge_case_slopes():
    rng = random.Random(1)
    random_slopes = [
        slope(
            pid,
            rng.choice(["9", "10", 10, None, ""]),
            rng.choice(["easy", "medium", "hard", "Hard", ""]),
            rng.choice(["blue", "red", "black", "orange", " red"]),
            rng.choice([-5, 0, 5, "+250", 430]),
            rng.randrange(100, 4000),
            str(rng.randrange(1, 20)),
        )
        for pid in range(20, 60)
    ]
    identical_slopes = [slope(pid, "10") for pid in range(1, 20)]
    incomplete_slopes = [
        slope(60, duration=""),
        slope(61, length="1,2 km"),
        slope(None),
        slope(20, height=None),
    ]
    regions = [
        {"rid": 9, "name": {"it": "Valle é"}},
        {"rid": "10", "name": {"de": "Tal"}},
        7,
    ]
    sessions = [
        session(
            rng.choice(["shared", f"p{n % 9}", f"P{n % 9}"]),
            1,
            *rng.sample(range(10, 45), 2),
            uploaded=rng.choice([EARLY, EARLY, LATE, None]),
        )
        for n in range(60)
    ]
    edge_case_segments = [
        {
            "id": 2**40,
            "type": "Slope",
            "start": "2026-01-05T09:00:00.25+02:00",
            "speed": "n/a",
        },
        {"id": "tmp-1", "ID": "2", "completionPercentage": "90%", "distance": "12.5"},
        {"id": "60", "type": None, "start": "unknown"},
        5,
        None,
    ]
    sessions += [
        session(None, 50, 51),
        session("lifts only", 900),
        ("odd", json.dumps(edge_case_segments), LATE),
        ("lone", ' {"id": "21"} ', EARLY),
        ("cut", '[{"id": "52"}, {"id"', EARLY),
        ("empty", "[]", EARLY),
        ("blank", "", EARLY),
        ("null", None, EARLY),
    ]
    flags = [True, False, None]
    personas = [
        "shared",
        "shared",
        "p1",
        "P2",
        "odd",
        "lone",
        "lifts only",
        "unknown",
        None,
    ]
    return {
        "catalog_documents": [
            document(
                5,
                *random_slopes,
                slope(2**40, None),
                slope(21, height=7),
                "text",
                [],
                *incomplete_slopes,
            ),
            document(2, *identical_slopes, slope(22, height=9_000)),
            document(9, slope(70), name="Pistebasis"),
            document(3, *regions, name="talschaften"),
            (6, "pistebasis", document(6, slope(71))[2][:-2]),
            (7, "pistebasis", None),
            (8, None, '{"items": 3}'),
        ],
        "ski_sessions": sessions + sessions[:3],
        "recommendation_requests": [
            (n, rng.choice(personas), *rng.choices(flags, k=2), count)
            for n, count in enumerate([None, -1, 0, 1, 5, 2**31 - 1] * 15)
        ],
    }


def _make_edge_case_pistes():
    rng = random.Random(2)
    pistes = [make_piste(n, 100 + n) for n in range(12)]
    pistes += [
        make_piste(
            n,
            rng.choice([100 + n, 100 + n, 101, None]),
            rng.randrange(-50, 900),
            rng.randrange(100, 5000),
            rng.randrange(30),
            slope_cat=rng.choice(["easy", "hard", "HARD", 'sehr "schwer"', None]),
            slope_type=rng.choice(["red", "black", "grün"]),
            region_id=rng.choice([1, 2, 2**40]),
        )
        for n in range(12, 40)
    ]
    pistes.append(make_piste(2**40, 7, length=99_999, altitude_to=None))
    visited_ids = [100] * 9 + [101, 102, 102, 7, 999, None, *range(112, 126)]
    visit_lines = [
        "h",
        "1;5;13/01/2026 09:05",
        "",
        ";;",
        "1;x;y",
        "1;5;30/02/2026 09:05",
        "1;5",
    ]
    dump_lines = [
        "-- note",
        INSERT.format("'it''s'", "NULL"),
        "COMMIT;",
        INSERT.format("''", "'["),
    ]
    return {
        "pistes": pistes,
        "piste_visits": [
            (None, pid, rng.choice([EARLY, LATE, None])) for pid in visited_ids
        ],
        "import_files": [
            (
                "_a b%41+é.csv.gz",
                "piste_csv",
                f"header\n{make_piste_csv_line()}\n\n{make_piste_csv_line()}",
            ),
            ("Z/z", "piste_csv", f"\n{make_piste_csv_line(name=chr(34))}\n"),
            (
                "bad",
                "piste_csv",
                f"h\n{make_piste_csv_line()}\n{make_piste_csv_line(length='3000000000')}\nx;y\n",
            ),
            (".visits", "visit_csv", "\r\n".join(visit_lines)),
            ("dump", "session_dump", "\n".join(dump_lines)),
            ("", "session_dump", ""),
            ("other", "weather", "x\ny"),
        ],
    }


def _make_edge_case_texts():
    rng = random.Random(3)
    vocabulary = [
        "snow",
        "Lift",
        "café",
        "雪",
        "🎿",
        "hut_7",
        "wind\n",
        "ice\n\n",
        "{CONTEXT}",
    ]
    long_texts = [" ".join(rng.choices(vocabulary[:size], k=600)) for size in (6, 7, 9)]
    texts = [
        *["Wind closes the ridge."] * 6,
        *long_texts,
        "x" * 2_500,
        "y" * 1_000,
        None,
        "",
        " ?! ",
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(20)]
    vectors += [vectors[0]] * 10 + [None, [], [1.0] * 63]
    vectors += [
        [invalid_value, *vectors[1][1:]]
        for invalid_value in (None, math.nan, -math.inf)
    ]
    questions = [
        "Does WIND close it?",
        "snow 雪",
        "snow 雪",
        "%s $1 \\ {CONTEXT}",
        "?",
        "",
        None,
    ]
    return {
        "guide_documents": [
            (f"{'gGé'[n % 3]}{n}", text) for n, text in enumerate(texts)
        ],
        "guide_updates": [
            (9, "g6", "Shorter now."),
            (2, "g6", long_texts[0] * 2),
            (3, "G7", None),
            (4, "g0", texts[0]),
            (5, "G0", long_texts[1]),
            (6, None, "No key."),
            (7, "é11", None),
            (8, "new", ""),
        ],
        "guide_questions": list(enumerate(questions)),
        "documents": list(enumerate(texts)),
        "embeddings": [
            (n, vector, rng.choice([1, 2, None])) for n, vector in enumerate(vectors)
        ],
    }
