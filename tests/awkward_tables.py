"""Small edge-case test tables. All values, including the corrupt text, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadledger import steps
from loadledger.orders import ORDER_COLUMNS, STANDARD_HEADER
from tests.helpers import HEADER_LINE

TEXT, TIME = pa.string(), pa.timestamp("us")
NAN, INFINITY = float("nan"), float("inf")

IDS = [
    "007",
    "7",
    "0",
    "65535",
    "65537",
    "9" * 18,
    "1" * 19,
    " 8",
    "-3",
    "٣",
    "",
    "Order ID",
    None,
]
PRODUCTS = [
    *[
        "Desk Lamp",
        "desk lamp",
        " Desk  Lamp ",
        "Dsek Lamp",
        "Desk Lamps",
        "Desk\u00a0Lamp",
    ],
    *[
        "Café Mug",
        "Cafe\u0301 Mug",
        "CAFÉ MUG",
        "Mug 😀",
        "Mug 😁",
        '24" Screen',
        "a||b",
        "#1",
    ],
    *["C:\\Cable\\", 'say \\"hi\\"', "x", "xy", " ", "", "NULL", "n/a", "NaN ", None],
]
QUANTITIES = [
    "1",
    "2",
    "01",
    "0",
    "000",
    "-1",
    "two",
    "9" * 9,
    "1" * 10,
    "1 ",
    "1.0",
    "",
    None,
]
PRICES = [
    "11.95",
    "11.9",
    "12",
    "1195",
    "0",
    "59.75",
    "2.39",
    "1.",
    ".5",
    "1.234",
    "1e2",
    "",
    None,
]
DATES = [
    *[
        "03/10/24 02:30",
        "11/03/24 01:30",
        "02/29/24 23:59",
        "01/01/24 00:00",
        "12/31/99 23:59",
    ],
    *[
        "01/01/70 00:00",
        "02/29/23 10:00",
        "04/19/24 24:00",
        "13/01/24 10:00",
        "00/00/00 00:00",
    ],
    *[
        "4/9/24 8:46",
        "4/9/2024",
        "04/19/24",
        "04/19/1999 08:46",
        "04/19/24 08:46:60",
        "4/9/024",
    ],
    *[
        "04/19/24 08:46:10",
        " 04/19/24 08:46 ",
        "2024-04-19 08:46:10",
        "2024-4-19 08:46:10",
    ],
    *[
        "2100-01-01 00:00:00",
        "04/19/24  08:46",
        "04/19/24 08:46Z",
        "04/19/24 8:4",
        "",
        "?",
        None,
    ],
]
ADDRESSES = [
    "1 Oak St, Springfield",
    "2 Elm St",
    " 2 Elm St",
    "x" * 3000,
    "|",
    '"',
    "\t",
    "",
    None,
]


def _table(rows, **column_types):
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types.items())
    )


def _make_order_rows(rng, count, days):
    """Generate a steady daily order volume with one gap and one spike, mixing in edge cases."""
    rows = []
    for index in range(count):
        day = rng.choice([d for d in range(days) if d not in (40, 41)] + [days - 5] * 9)
        ordered_at = datetime(2024, 1, 1) + timedelta(
            days=day, minutes=rng.randrange(1440)
        )
        valid_row = [
            str(1000 + index // 2 * 2),
            rng.choice(PRODUCTS[:8:3]),
            "1",
            "11.95",
        ]
        valid_row += [ordered_at.strftime("%m/%d/%y %H:%M"), ADDRESSES[0]]
        pools = (IDS, PRODUCTS, QUANTITIES, PRICES, DATES, ADDRESSES)
        edge_case_rate = rng.choice([0, 0, 0.3, 1])
        values = (
            rng.choice(pool) if rng.random() < edge_case_rate else v
            for v, pool in zip(valid_row, pools)
        )
        rows.append(tuple(values))
    return rows


def _make_delivery_table(files):
    rows = [
        (*row, name, arrived_at)
        for name, (arrived_at, lines) in files.items()
        for row in lines
    ]
    return _table(
        rows, **dict.fromkeys(ORDER_COLUMNS, TEXT), source_file=TEXT, arrived_at=TIME
    )


def _make_deliveries(rng):
    rows = _make_order_rows(rng, 700, days=70)
    non_data_rows = [(None,) * 6, STANDARD_HEADER, ("",) * 6]
    common_fields = ("1", "5", "01/20/24 09:00")
    collisions = [
        ("50", "Kettle", *common_fields, None),
        ("50", None, "Kettle", *common_fields),
        ("50||Kettle", *common_fields, None, None),
        ("51", "a||b", *common_fields, "c"),
        ("51||a", "b", *common_fields, "c"),
        ("52", "a||b", *common_fields, "c"),
        ("52||a", "b", *common_fields, "c"),
    ]
    amendments = [
        ("60", "Fan", str(n // 2), str((n + 1) // 2), DATES[0], "d") for n in range(40)
    ]
    date_cases = [("70", "Clock", "1", "5", date, "e") for date in DATES]
    dst_start = datetime(2024, 3, 10, 2, 30)
    dst_end = datetime(2024, 11, 3, 1, 30)
    files = {
        "a.csv": (dst_start, rows[:250] + non_data_rows * 3 + rows[:20] + collisions),
        "B.csv": (dst_start, rows[240:450] + non_data_rows + amendments + date_cases),
        "c.csv": (
            dst_start + timedelta(hours=336),
            rows[450:600] + non_data_rows[:2] + date_cases,
        ),
        "d.csv": (dst_end, rows[600:] + date_cases),
        "d again.csv": (dst_end, date_cases + rows[:599:-1]),
        "d thrice.csv": (
            dst_end + timedelta(days=1),
            rows[600:] + date_cases + date_cases[:1],
        ),
        "bad.csv": (
            dst_end,
            [("80", None, "1", "5", "08/01/24 10:00", "f"), non_data_rows[0], rows[3]],
        ),
        "half.csv": (
            dst_end,
            [("81", None, *common_fields, "f"), ("82", "Fan", *common_fields, "f")],
        ),
        "shift 1.csv": (dst_start, collisions[:1]),
        "shift 2.csv": (dst_start, collisions[1:2]),
    }
    for n in range(12):
        files[f"link {n}.csv"] = (
            dst_start,
            [(f"9{k}", "Pen", *common_fields, f"g{k}") for k in (n, n + 1)],
        )
    january_rows = [row for row in rows if (row[4] or "").startswith("01/")]
    resent_files = {
        "r1.csv": (
            datetime(2025, 1, 5),
            january_rows[10:] + non_data_rows + collisions[1:],
        ),
        "r2.csv": (
            datetime(2025, 1, 5),
            [(*r[:4], "01/02/25 10:00", None) for r in january_rows[:30]],
        ),
        "r3.csv": (
            datetime(2024, 1, 1),
            [("70", "Clock", None, "5", "01/03/25 10:00", "e")],
        ),
    }
    return _make_delivery_table(files), _make_delivery_table(resent_files)


def _make_csv_lines():
    valid_line = '1,Lamp,2,11.95,04/19/24 08:46,"1 Oak St, Springfield"'
    quoted_header = ",".join(f'"{name}"' for name in STANDARD_HEADER)
    dirty_lines = [
        valid_line,
        valid_line,
        "",
        "  ",
        ",,,,,",
        '"","","","","",""',
        HEADER_LINE,
        quoted_header,
    ]
    dirty_lines += [
        '2,"24\\" Screen, flat", 1 ,5,02/30/24 10:00,x',
        "3,Mug",
        "3,,Mug",
        valid_line + ",",
        "#4",
    ]
    nonstandard_header = " ORDER DATE ,Note,order id,Order Id "
    wide_header = '"a,b",c,d,e,f,g,Product'
    files = {
        "raw/webshop/b.csv": ["", " ", HEADER_LINE, *dirty_lines],
        "raw/webshop/a +%41 [é]=.csv": [
            quoted_header,
            valid_line,
            "5,Fan,1,2,03/10/24 02:30,y",
        ],
        "raw/webshop/blank.csv": ["", " "],
        "raw/webshop/_hidden=1.csv": [HEADER_LINE, "stray"],
        "raw/webshop/.hidden.csv": [HEADER_LINE, "stray"],
        "raw/webshop/upper.CSV": [HEADER_LINE, "stray"],
        "raw/webshop/year=2023/old.csv": [HEADER_LINE, "deeper"],
        "raw/webshop/a.csv/old.csv": ["other", "deeper"],
        "raw/reseller/1.csv": [HEADER_LINE, *dirty_lines],
        "raw/reseller/2.csv": ["", nonstandard_header, "04/19/24 08:46,n,1,2", "x"],
        "raw/reseller/3.csv": [wide_header, "1,2,3,4,5,6,Fan,8", wide_header],
        "raw/reseller/4.csv": ["Note", "only this"],
        "raw/clean/1.csv": [HEADER_LINE, valid_line],
        "raw/wide/1.csv": [
            f"No.,{HEADER_LINE},a`b",
            f"7,{valid_line},",
            f"8,{valid_line},z",
        ],
        "raw/shifted/1.csv": ["Order Date,Product", "x,", ",x"],
        "raw/undated/1.csv": [
            "order date,Product",
            "04/19/24 08:46,Fan",
            "04/19/24 08:46,Fan",
        ],
        "raw/idle/1.csv": [HEADER_LINE],
    }
    rows = [
        (path.rpartition("/")[0] + "/", path.rpartition("/")[2], line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return _table(
        rows[::-1], folder=TEXT, file_name=TEXT, line_no=pa.int64(), line_text=TEXT
    )


def _make_feed_configs():
    standard_columns = list(STANDARD_HEADER)
    feeds = [
        (name, name, standard_columns)
        for name in ("webshop", "reseller", "clean", "wide", "idle")
    ]
    feeds += [
        ("absent", "absent", standard_columns),
        ("shifted", "shifted", []),
        (
            "strict",
            "undated",
            ["Order Date", None, "Product", "Order Date", "Product "],
        ),
        ("lenient", "undated", ["Product"]),
        ("idle and strict", "idle", ["Coupon"]),
    ]
    rows = [
        (
            name,
            f"raw/{folder}/",
            f"out/{name}/",
            expected_columns,
            "spark_catalog",
            "db",
            f"s{n % 2}",
            "e",
        )
        for n, (name, folder, expected_columns) in enumerate(feeds)
    ]
    path_fields = dict.fromkeys(
        ["feed_name", "raw_data_path", "cleansed_data_path"], TEXT
    )
    table_fields = dict.fromkeys(
        ["catalog_name", "database_name", "logs_table", "error_table"], TEXT
    )
    return _table(rows, **path_fields, expected_columns=pa.list_(TEXT), **table_fields)


def _make_logs(rng):
    invalid_timestamps = [
        "",
        "soon",
        "2024-02-30{}10:00:00",
        "2024-01-01{}24:00:00",
        "2024-01-01{}10:00",
    ]
    invalid_timestamps += [
        "2023-01-01{}10:00:00.1234567",
        "2024-01-01{}10:00:60",
        "2024-01-01_10:00:00",
    ]
    messages = [
        "Duplicate rows found: 3",
        "Duplicate rows found: 0",
        "Duplicate rows found: 3\n",
    ]
    messages += [
        "Null columns: a|| b|a",
        "Missing columns: ",
        "Missing columns: x\ny|z",
        "",
    ]
    messages += [
        "null columns: a",
        "Task 12 lost\n\tat a.B.c(B.scala:7)",
        "Task 3 lost\r\nagain",
    ]

    def format_or_corrupt(timestamp, separator):
        if rng.random() < 0.06:
            return rng.choice(invalid_timestamps).format(separator)
        return timestamp.isoformat(separator).removesuffix(
            "00000" if timestamp.microsecond else ""
        )

    step_rows, error_rows = [], []
    for run_index in range(160):
        run_id = f"run {run_index}" + "'" * (run_index % 2)
        base_time = rng.choice(
            [(2023, 12, 31, 22), (2024, 3, 10, 0), (2024, 6, 30, 22)]
        )
        timestamp = datetime(*base_time) + timedelta(minutes=15 * rng.randrange(24))
        labels = [label for label in steps.STEP_NUMBERS if rng.random() < 0.8] + [
            "other"
        ]
        for label in labels[: rng.choice([1, 3, 9, 9, 9])] + rng.choice(
            [[], [], [steps.WRITE]]
        ):
            is_other_process = rng.random() < 0.05
            process = (
                rng.choice(["north", "North"])
                if is_other_process
                else f"load {run_index % 3}"
            )
            timestamp += timedelta(
                minutes=rng.choice([0, 0, 30]), seconds=rng.choice([0, 0, 0, 0.5])
            )
            num_copies = rng.choice([1, 1, 1, 1, 2])
            if rng.random() < 0.2:
                record = (
                    format_or_corrupt(timestamp, "T"),
                    run_id,
                    process,
                    label,
                    "x",
                    rng.choice(messages),
                )
                error_rows += [record] * num_copies
                continue
            seconds = rng.choice([0, 0.25, 900, 1800, -60, rng.randrange(4000)])
            times = format_or_corrupt(timestamp, " "), format_or_corrupt(
                timestamp + timedelta(seconds=seconds), " "
            )
            duration = (
                rng.choice([NAN, INFINITY, -INFINITY])
                if rng.random() < 0.05
                else seconds
            )
            row_count = rng.choice([None, 0, 100, 100, 200, 201, 2**31 - 1])
            counts = row_count, rng.choice([None, 5, 6, 6])
            step_rows += [
                (run_id, *times, float(duration), process, label, "x", *counts)
            ] * num_copies
    labels = dict.fromkeys(
        ["process_name", "sub_process_name", "table_destination"], TEXT
    )
    times = {"ts_start": TEXT, "ts_end": TEXT, "duration_seconds": pa.float64()}
    counts = dict.fromkeys(["record_insert", "column_length"], pa.int32())
    return (
        _table(step_rows, uuid=TEXT, **times, **labels, **counts),
        _table(error_rows, log_timestamp=TEXT, uuid=TEXT, **labels, error_message=TEXT),
    )


def _make_typed_table():
    noon = datetime(2024, 1, 1, 12)
    rows = [
        (1, 0.0, noon),
        (1, -0.0, noon),
        (2, NAN, None),
        (2, NAN, None),
        (None, None, None),
    ]
    rows += [(3, 1.0, noon), (3, 1.0, noon + timedelta(microseconds=1))]
    return _table(
        rows, **{"copies": pa.int64(), "a.b": pa.float64(), "row_count": TIME}
    )


def write(output_dir, with_rows=True, seed=7):
    """Write all tables to ``output_dir`` (empty if ``with_rows`` is false) and return its path."""
    rng = random.Random(seed)
    tables = dict(zip(["order_feed", "order_resends"], _make_deliveries(rng)))
    tables |= dict(zip(["process_logs", "error_logs"], _make_logs(rng)))
    tables |= {"csv_lines": _make_csv_lines(), "feed_configs": _make_feed_configs()}
    tables |= dict.fromkeys(["lineitem", "orders", "events"], _make_typed_table())
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)
