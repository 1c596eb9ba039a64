"""Copies of the sample tables with injected edge cases that the schemas allow but clean data lacks.

All edge-case values below are synthetic.
"""

import random
import shutil
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from servicebay.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS, VISIT_COLUMNS

NAN = float("nan")
TABLES = (
    "raw_visits",
    "visit_history",
    "visit_files",
    "visit_changes",
    "score_log",
    "forecast_log",
)

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "x\r\ny",
        "x\ry",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        " a,b ",
        "#x",
        "É🔧",
        chr(0xFFFF),
    ),
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
]
EDGE_CASE_CELLS = [
    *EDGE_CASE_STRINGS,
    *("1.#IND", " 1.#IND", "1.2.3", ".", "5.", ".5k", "$ 5", ",5", "5 ,k", "1,2.3,4M"),
    *("9" * 400, "1e999", "-1e-999", "٣", "1.0"),
    *(
        "29/02/2023",
        "1/1/1677",
        "31-12-2261 23:59:59",
        "3/4-2024",
        "2024-4-3 24:00",
        "3/4/2024\n",
    ),
    *("\N{EM SPACE}3/4/2024 7:05", "0/1/2024", "1/13/2024", "2024/04/03"),
    *("\xa0YES\t", "yes\n", " N/A ", "NONE", "nAn", "A \N{LINE SEPARATOR} B"),
]
EDGE_CASE_UPLOADS = [
    "",
    "\ufeff",
    "\n\r\n\n",
    "Date,Customer_ID",
    "\ufeff\r\nDate,Customer_ID\r\n\r\n1/1/2024,A\r\n",
    'Date,Customer_ID\n1/1/2024,"never closed\n2/1/2024,B\n',
    'Date,"Customer_ID\n',
    "Date,Rating\n1/1/2024,4\n",
    'Date,Customer_ID,Notes\n1/1/2024,A,17" rim\n2/1/2024,B,"a ""b"", c\r\nd"\n3/1/2024,C,"x"y\n',
    'date, customer id ,DATE,,Bay?,"Bay, lift"\n'
    + '1/1/2024,A,2/2/2024,1,true,9223372036854775808\n,\n \n""\n1,2,3,4,5,6,7',
    'Customer_ID,Visit Date,Rating,Visit_ID\n"NA",1/1/2024, +4 ,x\nB\\,2/1/2024,"",7\n',
    "Date,Customer_ID,Service_Cost\n"
    + "".join(f"{n % 28 + 1}/1/2024,C{n % 90},{n}k\n" for n in range(1500)),
    'Date,Customer_ID,Notes\n1/1/2024,A,"' + 'long ""note"",\n' * 8000 + '"\n',
]


def _inject_random_values(rows, columns, values, probability, rng):
    for row in rows:
        row.update(
            {name: rng.choice(values) for name in columns if rng.random() < probability}
        )


def _perturb_raw_visits(rows, rng):
    _inject_random_values(rows, VISIT_COLUMNS[1:], EDGE_CASE_CELLS, 0.1, rng)
    return [row for row in rows if "2261" not in (row["visit_date"] or "")]


def _perturb_visit_history(rows, rng):
    _inject_random_values(rows, ["customer_id"], ["walk-in"], 0.33, rng)
    _inject_random_values(rows, ["customer_id"], EDGE_CASE_STRINGS[1:], 0.03, rng)
    _inject_random_values(rows, ["visit_id"], [7], 0.3, rng)
    _inject_random_values(
        rows, [*CATEGORY_COLUMNS, "notes"], EDGE_CASE_STRINGS, 0.02, rng
    )
    _inject_random_values(
        rows, MEASURE_COLUMNS, [None, NAN, -0.0, 0.0, -2500.25, 0.1], 0.15, rng
    )
    return [
        row
        for row in rows
        if row["visit_date"].month not in (7, 8, 9)
        and row["visit_date"] < date(2024, 12, 20)
    ]


def _perturb_visit_changes(rows, rng):
    _inject_random_values(rows, ["visit_id"], [7, 8], 0.2, rng)
    _inject_random_values(rows, ["visit_date"], [None, date(2021, 12, 25)], 0.1, rng)
    _inject_random_values(
        rows, ["customer_id", "service_type"], [None, "", "walk-in"], 0.15, rng
    )
    _inject_random_values(rows, ["service_cost"], [None, NAN], 0.2, rng)
    return rows + rows[:40]


def _perturb_score_log(rows, rng):
    _inject_random_values(
        rows,
        ["churn_probability"],
        [None, NAN, -0.0, 0.0, 0.4, 0.5, 0.7, 1.0, -0.1, 55.0],
        0.3,
        rng,
    )
    _inject_random_values(rows, ["customer_id"], ["walk-in", ""], 0.3, rng)
    nan_only_model_row = {
        **rows[0],
        "score_id": 1,
        "model_name": "",
        "churn_probability": NAN,
    }
    return [*rows, *rows[:1] * 200, nan_only_model_row]


def _perturb_forecast_log(rows, rng):
    _inject_random_values(rows, ["predicted"], [None, NAN, -1.5], 0.2, rng)
    _inject_random_values(
        rows, ["workshop_location", "service_type"], [None, "", "unheard of"], 0.1, rng
    )
    _inject_random_values(
        rows, ["target_date"], [date(2020, 1, 1), date(2024, 3, 4)], 0.2, rng
    )
    return rows + rows[:50]


def _perturb_visit_files(rows, rng):
    landed_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    uploads = [
        (f"odd_{index}.csv", text) for index, text in enumerate(EDGE_CASE_UPLOADS)
    ]
    uploads += [("sent_again.csv", text) for text in EDGE_CASE_UPLOADS[8:11]]
    uploads += [("broken_again.csv", text) for text in EDGE_CASE_UPLOADS[4:6]]
    return rows + [
        {
            "file_id": file_id,
            "file_name": name,
            "landed_at": landed_at,
            "csv_text": text,
        }
        for file_id, (name, text) in enumerate(uploads)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    perturbations = (
        _perturb_raw_visits,
        _perturb_visit_history,
        _perturb_visit_files,
        _perturb_visit_changes,
        _perturb_score_log,
        _perturb_forecast_log,
    )
    for name, perturb in zip(TABLES, perturbations, strict=True):
        source_table, rng = pq.read_table(
            source_dir / f"{name}.parquet"
        ), random.Random(name)
        # Duplicate log entries must stay identical, so deduplicate before perturbing and add duplicates afterwards.
        rows = perturb(
            list({repr(row): row for row in source_table.to_pylist()}.values()), rng
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )
    shutil.copyfile(
        source_dir / "churn_trees.parquet", target_dir / "churn_trees.parquet"
    )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    shutil.copyfile(
        source_dir / "churn_trees.parquet", target_dir / "churn_trees.parquet"
    )
    return str(target_dir)
