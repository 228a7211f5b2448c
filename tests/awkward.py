"""Generate small staffing tables covering the edge cases their schemas allow.

All data is synthetic. Values are drawn from short lists so that duplicates, ties, nulls, adjacent
periods and cycles are common, and one hot key accounts for about a third of each table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [1] * 9 + [*range(2, 14), None, None, 0, -5, 2**63 - 1, -(2**63)]
FEW_IDS = [1, 1, 2, 3, None]
BATCHES = [2, 3, 5, 9]

TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "é",
    "é",
    "～",
    "😀",
    "NULL",
    'q"',
    "x,y",
    "\\",
]
LINE_BREAKS = ["1\r\n2", "\r", "\n", 'z"\r\n"', "\r\n"]
LONG_TEXTS = ["ไทย" * 30, "w" * 4000]
NOTES = [
    *TEXTS,
    *LINE_BREAKS,
    *LONG_TEXTS,
    "Paid trail",
    "CAFÉ",
    "a\ncafé",
    "cafe",
    "\t#",
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "40.",
        ".5",
        "+.005",
        "-2.345",
        " 7 ",
        "1e2",
        "1E-45",
        "0e45",
        "1e45",
    ),
    *(
        "999999.994",
        "999999.995",
        "12,50",
        "1 200",
        "NaN",
        "15d",
        "๑๒๐",
        ".",
        "-",
        "5\n",
        "\t5",
    ),
]
GRADES = [None, "", "1", " 02 ", "2.50", "-.5", "+10."]
SHARES = [
    None,
    0.0,
    -0.0,
    1.0,
    2 / 3,
    -0.5,
    1e7,
    5e-11,
    1e-11,
    1e28,
    float("nan"),
    float("inf"),
]

SPECIAL_TIMES = [
    datetime(1922, 3, 3, 8, 15),
    datetime(2011, 12, 30, 12),
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2023, 4, 3, 9),
    datetime(2023, 6, 15, 9),
    datetime(2023, 6, 15, 9, 0, 1),
    datetime(2023, 6, 15, 17),
    datetime(2023, 6, 30, 23, 59, 59),
    datetime(2023, 9, 29, 9),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2099, 12, 31),
]
REGULAR_TIMES = [
    datetime(2022, 1, 1, 9) + timedelta(days=45 * step) for step in range(25)
]
TIMES = [*SPECIAL_TIMES, *REGULAR_TIMES, None, None]


def make_nullable_decimals(*values: str) -> list[Decimal | None]:
    return [None, *map(Decimal, values)]


HOURS = make_nullable_decimals(
    "0", "0.05", "-0.05", "0.5", "7.25", "7.26", "-10", "999.49", "999.50", "-999.99"
)
MONEY = make_nullable_decimals(
    "0", "0.50", "-0.50", "17", "100", "100.49", "100.50", "999999.99"
)
AMOUNTS = make_nullable_decimals(
    "0.005", "-0.005", "12.5", "12.5049", "999.9949", "999.995", "99999999.9999"
)

DATE_STRINGS = [
    *(
        None,
        "",
        "15/06/2023",
        "29/02/2024",
        "29/02/2023",
        "01/01/0001",
        "01/01/0000",
        "31/12/9999",
    ),
    *(
        "1/1/2022",
        " 01/01/2022",
        "01/01/2022\n",
        "10/10/1582",
        "٠١/٠١/٢٠٢٢",
        "00/01/2022",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_rows(count: int, *choices: list) -> list[tuple]:
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        duplicates = rng.choices(rows, k=len(rows) // 4) + rows[:1] * 30
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    def duplicate_and_assign_batches(rows: list[tuple]) -> list[tuple]:
        return [(*row, rng.choice(BATCHES)) for row in add_duplicates(rows)]

    def add_keys(rows: list[tuple]) -> list[tuple]:
        keys = rng.sample(range(1, 3 * len(rows)), len(rows))
        return [(key, *row) for key, row in zip(keys, rows)]

    def to_fact_row(claim: tuple) -> tuple:
        claim_id, emp_id, _, _, amount, state, spent_on, _, paid_at, _ = claim
        rounded_amount = (
            amount
            if amount is None
            else amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        return claim_id, emp_id, rounded_amount, state or None, spent_on, paid_at

    states = [None, "", "PAID", "PAID", "FILED"]
    expense_types = ["Rail", *TEXTS[:3]]
    claims = add_keys(
        generate_rows(
            400,
            IDS,
            expense_types,
            NUMERIC_STRINGS,
            AMOUNTS,
            states,
            *[TIMES] * 3,
            NOTES,
        )
    )
    changed_ids = [None, *(claim[0] for claim in claims[:20])]
    old_claims = generate_rows(80, changed_ids, IDS, MONEY, states, TIMES, TIMES)
    staff = [
        (
            emp_id,
            name,
            dept,
            job,
            grade,
            pay,
            share,
            rng.choice(_get_manager_candidates(emp_id)),
            seen_at,
        )
        for emp_id, name, dept, job, grade, pay, share, seen_at in generate_rows(
            300, IDS, TEXTS[:4], FEW_IDS, TEXTS[:10], GRADES, MONEY, SHARES, TIMES
        )
    ]
    project_ids = [*IDS, *range(20, 50)]
    replaced_ids = [None] * 300 + [*project_ids, 77]
    duties = [None, "", "a", "a ", *LINE_BREAKS[:1]]
    time_entries = generate_rows(
        500, list(range(60)), IDS, IDS, TEXTS, HOURS, MONEY, TIMES, TIMES, NOTES
    )
    project_snapshots = generate_rows(
        250, project_ids, TIMES, TEXTS, TEXTS[:5], IDS, MONEY, replaced_ids
    )
    roster = generate_rows(
        200, IDS, FEW_IDS, duties, TIMES, TIMES
    ) + _generate_short_periods(rng)
    roster_keys = [None] * 40 + [5] * 400 + [*range(-3, 1400)]
    return {
        "time_entries": duplicate_and_assign_batches(time_entries),
        "expense_claims": claims,
        "staff_snapshots": duplicate_and_assign_batches(staff),
        "project_snapshots": duplicate_and_assign_batches(project_snapshots),
        "roster_checks": add_duplicates(
            generate_rows(300, IDS, FEW_IDS, duties, TIMES)
        ),
        "dept_snapshots": add_duplicates(
            generate_rows(60, IDS, TEXTS, [*IDS[6:], 99], TIMES)
        ),
        "roster_dim": add_keys(add_duplicates(roster)),
        "claim_fact": add_keys(
            add_duplicates([*map(to_fact_row, claims[:250]), *old_claims])
        ),
        "stored_dates": add_keys(
            generate_rows(60, DATE_STRINGS, *[[None, "", "7", "MAY  "]] * 6)
        ),
        "shift_fact": add_keys(
            add_duplicates(generate_rows(400, FEW_IDS, roster_keys, TIMES, HOURS))
        ),
    }


def write_tables(
    tables: dict[str, list[tuple]], template_dir: Path, output_dir: Path
) -> None:
    """Write tables using the schemas in ``template_dir``, and copy its load forms and catalog."""
    for name, rows in tables.items():
        schema = pq.read_schema(template_dir / f"{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    for name in ("load_forms", "source_columns"):
        pq.write_table(
            pq.read_table(template_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )


def _get_manager_candidates(emp_id: int | None) -> list[int | None]:
    """Return manager IDs: mostly the next employee (a long cycle), sometimes null or unknown."""
    next_emp_id = (emp_id or 0) % 13 + 1
    return [next_emp_id] * 8 + [1, None, 99]


def _generate_short_periods(rng: random.Random) -> list[tuple]:
    """Generate periods that are zero-length, adjacent, or separated by a small gap."""
    timestamps = sorted(SPECIAL_TIMES + REGULAR_TIMES)
    start_indices = (rng.randrange(len(timestamps) - 1) for _ in range(120))
    return [
        (
            rng.choice(IDS),
            rng.choice(IDS),
            "a",
            timestamps[i],
            timestamps[i + rng.randrange(2)],
        )
        for i in start_indices
    ]
