"""A small edge-case dataset for tests. All data is synthetic, including the malformed lines."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LAST_WEEK = date(2025, 9, 28)
MARKETS = ["Port Averlin QN", "port averlin qn ", "Peña & Lakes, XT", None]
ACTIVE_TERMS = [
    "solar kettle",
    "garden robot",
    "paper battery",
    "Solar Kettle",
    " leading space",
    'o\'clock "quoted", back\\slash ${env:HOME}',
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e wide",
    "\U0001f600 emoji",
    "long " * 300,
]
STEPS = ["Data Preparation", "Model Training"]

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCORE_FIELDS = {
    "dma_name": pa.string(),
    "term": pa.string(),
    "week": pa.date32(),
    "rank": pa.int64(),
    "score": pa.int64(),
    "refresh_date": pa.date32(),
}
LOG_ENTRY_FIELDS = {
    "start_time": UTC_TIMESTAMP,
    "end_time": UTC_TIMESTAMP,
    "status": pa.string(),
    "message": pa.string(),
}
TABLE_SCHEMAS = {
    "panel": SCORE_FIELDS,
    "panel_updates": SCORE_FIELDS,
    "panel_export": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "raw_line": pa.string(),
    },
    "markets": {"dma_id": pa.int64(), "dma_name": pa.string()},
    "baskets": {
        "basket_id": pa.int64(),
        "dma_name": pa.string(),
        "terms": pa.list_(pa.string()),
    },
    "run_log": {
        "pipeline_name": pa.string(),
        "step_name": pa.string(),
        **LOG_ENTRY_FIELDS,
    },
    "retrain_log": {"procedure_name": pa.string(), **LOG_ENTRY_FIELDS},
}


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are written with no rows."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    return write_tables(
        data_dir,
        panel=_make_panel_rows(rng),
        panel_updates=_make_update_rows(rng),
        panel_export=[
            (line_id, "made-up.csv", line) for line_id, line in enumerate(EXPORT_LINES)
        ],
        markets=[
            (1, MARKETS[0]),
            (2, MARKETS[2]),
            (3, "Never Heard From"),
            (4, "Gone Quiet"),
        ],
        baskets=_make_basket_rows(),
        run_log=_make_log_rows(
            rng, ["complete_pipeline", "other"], STEPS, "SUCCESS", "FAILED"
        ),
        retrain_log=_make_log_rows(
            rng,
            ["simple_retrain_models", "Simple_Retrain_Models"],
            None,
            "COMPLETED",
            "STARTED",
        ),
    )


def _make_score_row(term, weeks_ago, score, market=MARKETS[0], days_late=0):
    week = LAST_WEEK - timedelta(weeks=weeks_ago)
    return market, term, week, 1, score, week + timedelta(days=days_late)


def _make_active_term_rows(rng, week_offsets):
    rows = []
    for term_index, term in enumerate(ACTIVE_TERMS):
        for weeks_ago in week_offsets:
            level = (
                25
                + 4 * term_index
                + 15 * math.sin(2 * math.pi * weeks_ago / 52 + term_index // 4)
                - weeks_ago * (term_index % 3 - 1) / 20
            )
            for market in MARKETS:
                if rng.random() < 0.6:
                    score = round(
                        level
                        + rng.gauss(0, 3)
                        + rng.choices([0, 45, -40], [96, 3, 1])[0]
                    )
                    row = list(
                        _make_score_row(
                            term,
                            weeks_ago,
                            min(max(score, 0), 100),
                            market,
                            rng.choice([0, 1, 13, 14]),
                        )
                    )
                    row[2] += timedelta(days=rng.choices([0, 1, 6], [96, 2, 2])[0])
                    row_with_nulls = tuple(
                        None if rng.random() < 0.02 else value for value in row
                    )
                    rows += [row_with_nulls] * rng.choice([1, 1, 2])
    return rows


def _make_panel_rows(rng):
    rows = _make_active_term_rows(rng, range(170))
    rows += [_make_score_row("constant", weeks_ago, 37) for weeks_ago in range(120)]
    rows += [
        _make_score_row("never scored", weeks_ago, None) for weeks_ago in range(60)
    ]
    rows += [
        _make_score_row("scored once", weeks_ago, 50 if weeks_ago == 3 else None)
        for weeks_ago in range(60)
    ]
    rows += [
        _make_score_row("scored long ago", weeks_ago, 50 if weeks_ago > 150 else None)
        for weeks_ago in range(130, 190)
    ]
    rows += [_make_score_row("three weeks", i % 3, 20 + i) for i in range(60)]
    rows += [
        _make_score_row("two distant weeks", 70 * (i % 2), 20 + 30 * (i % 2))
        for i in range(60)
    ]
    rows += [
        _make_score_row("one row short", weeks_ago, 50 + weeks_ago % 5)
        for weeks_ago in range(52)
    ]
    rows += [_make_score_row("mean of ten", weeks_ago, 10) for weeks_ago in range(60)]
    rows += [
        _make_score_row("barely eligible", weeks_ago, 90 if weeks_ago == 9 else 10)
        for weeks_ago in range(60)
    ]
    rows += [
        _make_score_row("ended early", weeks_ago, 30 + weeks_ago % 7, "Gone Quiet")
        for weeks_ago in range(40, 100)
    ]
    rows += [
        _make_score_row("daily riddle", weeks_ago, 40 + weeks_ago % 9)
        for weeks_ago in range(60)
    ]
    rows += [_make_score_row("daily riddle", 2, 61)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_update_rows(rng):
    rows = _make_active_term_rows(rng, [*range(-12, 2), 30, 160])
    rows += [
        _make_score_row("one row short", -1, 99),
        _make_score_row("newcomer", -2, 70),
    ]
    rows += [_make_score_row("constant", -1, 37), _make_score_row("constant", -2, 38)]
    rows += [_make_score_row("barely eligible", -i % 12, 0) for i in range(20)]
    rows += [
        _make_score_row("daily riddle", -10, 30),
        _make_score_row("daily riddle", 2, None, days_late=50),
    ]
    rows += [_make_score_row("daily riddle", -11, 90)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_basket_rows():
    baskets = [
        (MARKETS[0], ACTIVE_TERMS[:3]),
        (MARKETS[0], ACTIVE_TERMS[:3]),
        (
            MARKETS[0],
            [
                ACTIVE_TERMS[2],
                ACTIVE_TERMS[3],
                ACTIVE_TERMS[3],
                None,
                "unknown",
                "constant",
                "scored once",
            ],
        ),
        (MARKETS[2], ACTIVE_TERMS[4:]),
        (None, ACTIVE_TERMS[3:6]),
        ("Never Heard From", ACTIVE_TERMS[:2]),
        (MARKETS[1], ["unknown", "mean of ten"]),
        (MARKETS[1], [None]),
        (MARKETS[1], []),
        (MARKETS[1], None),
    ]
    return [
        (basket_id, market, terms) for basket_id, (market, terms) in enumerate(baskets)
    ]


def _make_log_rows(rng, jobs, steps, *statuses):
    rows = []
    for _ in range(120):
        start = datetime(2025, 3, 9, rng.randrange(8, 12), 59, 59, 700_000, UTC)
        seconds = rng.choice([None, 0, 0.6, -0.6, -1.5, 7200.25])
        end = None if seconds is None else start + timedelta(seconds=seconds)
        names = [rng.choice(jobs), rng.choice(steps)] if steps else [rng.choice(jobs)]
        rows.append(
            (*names, start, end, rng.choice(statuses), rng.choice([None, "two\nlines"]))
        )
    return rows + rows[:20]


EXPORT_LINES = [
    "dma_name,term,week,rank,score",
    "North,tea,2024-02-29,1,100",
    "North,tea,2024-02-29,1,100",
    '"A, ""B""", back\\slash ,"2024-01-07","",007',
    ",tea,2024-01-07,,",
    "North,tea,2023-02-29,1,1",
    "North,tea,2024-1-7,1,1",
    "North,,2024-01-07,1,1",
    'North,"tea,2024-01-07,1,1',
    'North,t"e"a,2024-01-07,1,1',
    "North,tea,2024-01-07,1,101",
    "North,tea,2024-01-07,-1,1",
    "North,tea,2024-01-07,1,1,",
    "",
]
