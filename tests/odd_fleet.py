"""Edge-case test data for a fleet of machines. All of it is synthetic, including the
corrupted text."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rigline.sources.tables import CHANNELS, SCHEMAS

KINDS = {"odd rotary": "rotary", "odd=pulse%": "pulse", "007": "belt"}
MACHINES = (*KINDS, "unlisted")

MESSAGES = [
    'a, "b"',
    " # é\\ ",
    "two\nlines",
    "NA",
    "e\rf",
    "c\r\nd",
    "a\n\nb",
    '"\n',
    "end\r",
]

# Sessions that span the Unix epoch, a DST gap, a month boundary and the holdout date.
SESSION_STARTS = (
    datetime(1969, 12, 31, 23, 45),
    datetime(2025, 3, 30, 1, 45),
    datetime(2025, 3, 31, 23, 45),
    datetime(2025, 6, 30, 23, 45),
)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_BLANKS = (None, "", " NA ", "nan")
_BAD_TIMES = (
    "30.02.2025 10:00",
    "1.1.2025 24:00",
    "1.1.2025 10",
    "1.1.25 1:00",
    "1.1.2025 1:00\n",
)
_BAD_NUMBERS = ("1.5", "1,", "+1", "1 000", "\t2", "١", "1234567890")

# Raw file contents for the machine "odd rotary", keyed by relative path.
FILES = {
    "My DataRecorder/_first.csv": (
        b'\xef\xbb\xbf\r\n  \r\nmessage,power_kw,Timestamp,vib.rms,power_kw,"a,b"\r\n'
        b'"door, ""left""",1.5e0,2025-03-30T02:30:00.25,0.1,9,x\r\n'
        b"\r\n"
        b" # \xff\\ , 2 ,2025-03-30 02:31:00,NA\r\n"
        b'"never closed,3,2025-03-30 02:32:00\r\n'
        b'"in"side "it,1e999,2025-02-30 02:33:00,,,,surplus\r\n'
        b",.5,2025-03-30 02:40:00"
    ),
    "My DataRecorder/second.csv": b"Timestamp,air_temp_c\n2025-03-30 02:35:00,21\n,\nsoon,1,5\n",
    "My DataRecorder/header only.csv": b"Timestamp,F\xc3\xbchler,n_UL\n",
    "My DataRecorder/empty.csv": b"",
    "My DataRecorder/NOT.CSV": b"Timestamp\n2025-03-30 02:35:00\n",
    "My DataRecorder/old/second.csv": b"Timestamp\n2025-03-30 02:35:00\n",
    "protocoll_series/b.csv": (
        b"end_time;start_time;T_drying;n_UL\n30.3.2025 2:40;30.03.2025 02:30;0;600\n;;;\n"
        b"30.3.2025 2:36;30.3.2025 2:35;40;6x\nlate;30.3.2025 2:39\n"
    ),
    "protocoll_series/a.csv": b"start_time;end_time;n_UL\n30.3.2025 2:30;30.3.2025 2:31;1\n",
    "lascar_protocoll/windows.csv": b"start_time;end_time\n;\n30.3.2025 2:30;\n",
    "USB_Lascar/one.csv": (
        b"Nr;Zeit;\xb0C\n1;30.3.2025 2:29;19\n2;30.3.2025 2:30:00;20,5; 007 \n3;30.3.2025 2:31;x\n"
        b'4;30.3.2025 2:37;22;NA\n5;30.3.2025 2:32;23;\x96\x81\n6;;1;8\n7;30.3.2025 2:31;"24"\n'
    ),
    "USB_Lascar/two.csv": b"\n1;30.3.2025 2:30;0;9\n1;30.03.2025 02:30;99;7\n",
    "protocoll_dryness/1.csv": (
        b"n_UL;T_drying;n_set;m_before;m_after;m_diff;m_diff_mean\n600;0;1;1;2;1;9\n"
    ),
    "protocoll_dryness/2.csv": (
        b"m_diff_mean;n_UL;T_drying;n_set;m_before;m_after;m_diff;t_duration\n"
        b"0,7;600;0;1;1.5;2;1;90s\n0,50;600;0;1;1;2;1\n;;;\n0,9;600;0;1;1;2;1;s\n"
    ),
    "IR_temp/ir.csv": b"IR_temp;T_dryness;n_UL;IR_mean\r\n30,5;0;600;31\r\nhot\r\n",
}


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], beside: Path | None = None
) -> str:
    """Write all tables as Parquet, empty by default. Prepend the rows in ``beside``, if given."""
    for name, ddl in SCHEMAS.items():
        fields = [column_def.split() for column_def in ddl.split(",")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        arrow_tables = [pa.Table.from_pylist(tables.get(name, []), schema)]
        if beside is not None:
            arrow_tables.insert(
                0, pq.read_table(beside / f"{name}.parquet").cast(schema)
            )
        pq.write_table(pa.concat_tables(arrow_tables), output_dir / f"{name}.parquet")
    return str(output_dir)


def rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate synthetic rows, keyed by table name."""
    draw = random.Random(seed)
    ids = itertools.count(-500)
    table_specs = {
        "recorder_readings": ("reading_id", _generate_readings, 1),
        "logger_lines": ("line_id", _generate_logger_lines, 3),
        "run_protocol": ("run_id", _generate_periods, 1),
        "logger_windows": ("window_id", _generate_periods, 1),
        "lab_sheet": ("weighing_id", _generate_weighings, 1),
        "ir_sheet": ("sample_id", _generate_ir_samples, 1),
    }
    tables = {name: [] for name in table_specs}
    for (name, (id_column, generate_rows, num_files)), machine in itertools.product(
        table_specs.items(), MACHINES
    ):
        for start, file_index in itertools.product(SESSION_STARTS, range(num_files)):
            line_number = 0
            for row in generate_rows(draw, start):
                line_number += draw.choice([1] * 9 + [5000])
                file_name = f"{start:%Y%m%d}_{row.get('part', file_index)}.csv"
                source = {
                    "machine": machine,
                    "src_file": file_name,
                    "src_row": line_number,
                }
                tables[name].append({**row, **source, id_column: next(ids)})
    tables["recorder_readings"] += draw.choices(tables["recorder_readings"], k=200)
    for table in tables.values():
        draw.shuffle(table)
    tables["machines"] = [
        {"machine": machine, "kind": kind} for machine, kind in KINDS.items()
    ]
    tables["inbox_files"] = _deliveries()
    tables["dryness_targets"] = [
        target | {"target_id": next(ids)} for target in _generate_targets(draw)
    ]
    return tables


def _maybe_corrupt(draw, text, invalid_values, probability=0.06):
    return (
        draw.choice([*_BLANKS, *invalid_values])
        if draw.random() < probability
        else text
    )


def _format_day_first(draw, time, seconds=False):
    padded = f"{time:%d.%m.%Y %H:%M}"
    unpadded = f"{time.day}.{time.month}.{time.year} {time.hour}:{time:%M}"
    suffix = f":{time:%S}" if seconds and (time.second or draw.random() < 0.5) else ""
    return _maybe_corrupt(
        draw, draw.choice([padded, unpadded, " " + unpadded]) + suffix, _BAD_TIMES
    )


def _format_decimal_comma(draw, value):
    return _maybe_corrupt(draw, f"{value:.5f}".replace(".", ","), _BAD_NUMBERS)


def _generate_readings(draw, time):
    step_seconds = [0, 0.001, 1, 5, 5, 10, 10, 10, 20, 20, 30, 30] * 3 + [
        60,
        60.001,
        90,
        300,
        300.001,
    ]
    flatline_end = time + timedelta(minutes=22)
    air_temp = 40
    for index in range(130):
        time += timedelta(seconds=draw.choice(step_seconds))
        if draw.random() < 0.1:
            time = time.replace(second=0, microsecond=0)
        air_temp = draw.choice([air_temp] * 5 + [40, 59.99, 60, 62, 65, 70])
        values = {name: draw.randint(2000, 9000) / 100 for name in CHANNELS}
        values |= {
            "air_temp_c": air_temp,
            "power_kw": draw.choice([0.3, 1, 2.25, 7.5, 7.75]),
        }
        if time < flatline_end:
            values["exhaust_temp_c"] = 30.1
        for name in CHANNELS:
            if draw.random() < 0.07:
                values[name] = draw.choice(
                    [None, float("nan"), float("inf"), float("-inf")]
                )
        yield {
            **values,
            "part": int(index > 60 or draw.random() < 0.2),
            "ts": None if draw.random() < 0.04 else time,
            "message": draw.choice([None] * 4 + MESSAGES),
            "received_at": time
            + timedelta(seconds=draw.choice([5] * 9 + [-60, 3600, 3601, 9e5])),
        }


def _generate_logger_lines(draw, time):
    for index in range(70):
        time += timedelta(
            seconds=draw.choice([30] * 9 + [60] * 9 + [0, 15, 120, 180, 210, -30])
        )
        serial = draw.choice(["7", "007", " 8 ", "10", "11", "12", "SN?"])
        starts_download = index == 1 or draw.random() < 0.01
        yield {
            "log_time": _format_day_first(draw, time, seconds=True),
            "temperature_c": _format_decimal_comma(draw, draw.randint(-50, 700) / 10),
            "serial_number": serial if starts_download else draw.choice(_BLANKS),
        }


def _generate_setting(draw):
    choices = {"n_ul": [600, 900, 950], "t_drying": [0, 42], "t_duration": [0, 90, 180]}
    return {name: draw.choice(values * 4 + [None]) for name, values in choices.items()}


def _generate_periods(draw, origin):
    for _ in range(12):
        start = origin + timedelta(minutes=draw.randrange(0, 60, 3))
        end = start + timedelta(
            minutes=draw.choice([-3, 0, 3, 3, 6, 6, 9, 9, 15] * 3 + [4000])
        )
        bounds = {
            "start_time": _format_day_first(draw, start),
            "end_time": _format_day_first(draw, end),
        }
        yield from [{**bounds, **_generate_setting(draw)}] * draw.choice([1, 1, 1, 2])


def _generate_weighings(draw, _):
    for index in range(70):
        mass_before = draw.randint(1, 9)
        mass_gain = draw.choice([0.5, 0.5, 0.5, 0.51, 0.52, 0.4999, 3])
        masses = [
            mass_before,
            mass_before + mass_gain + draw.choice([0, 0.00005, 0.00006]),
            mass_gain,
        ]
        masses = [0, 0, 0] if draw.random() < 0.07 else masses
        row = dict(
            zip(
                ["m_before", "m_after", "m_diff"],
                (_format_decimal_comma(draw, mass) for mass in masses),
            )
        )
        if draw.random() < 0.17:
            row |= _generate_setting(draw)
            row["t_duration"] = f"{row['t_duration']}{draw.choice(['', 's', 's '])}"
            row["m_diff_mean"] = _format_decimal_comma(
                draw, draw.choice([0.5, 0.50005, 0.50006, 0.9, 1.2])
            )
        elif draw.random() < 0.04:
            row["t_duration"] = draw.choice(["NA", "90 s"])
        yield {**row, "n_set": draw.choice([index] * 4 + [None])}


def _generate_ir_samples(draw, _):
    for index in range(25):
        row = {
            "ir_temp": _format_decimal_comma(
                draw, draw.choice([30, 30, 30.01, 34.5, 80])
            )
        }
        if draw.random() < 0.3:
            row |= dict(
                zip(
                    ["n_ul", "t_dryness", "t_duration_impulse"],
                    _generate_setting(draw).values(),
                )
            )
            row |= {
                "ir_mean": _format_decimal_comma(draw, draw.choice([30.01, 30.011])),
                "num_testrun": index,
            }
        yield row


def _generate_targets(draw):
    for machine, start, _ in itertools.product(
        MACHINES, [*SESSION_STARTS, None], range(5)
    ):
        yield {
            "machine": machine,
            "valid_from": start
            and start + timedelta(minutes=draw.choice([3, 3, 15, 30, 31])),
            "target_dryness": draw.choice(
                [0.1, 0.5, 0.50005, 0.9, 2, None, float("nan")]
            ),
        }


def _deliveries():
    files = [(f"data/odd rotary/{path}", content) for path, content in FILES.items()]
    files += [
        (path.replace("odd rotary", "unlisted"), content) for path, content in files
    ]
    files += [(f"data/007/{path}", content) for path, content in FILES.items()]
    files += [
        (
            "data/007/datarecorder copy/second.csv",
            b"Timestamp,power_kw\n2024-01-01 00:00:00,4\n",
        ),
        ("data/odd=pulse%/datarecorder/20250330_0.csv", b"Timestamp\n"),
        ("data/odd=pulse%/datarecorder/19691231_1.csv", b"power_kw\n3\n"),
        ("data/odd=pulse%/lascar/notes.txt", b"nothing"),
        ("data/unlisted/protocoll_dryness/3.csv", b""),
        ("data//datarecorder/a.csv", b"Timestamp\n1\n"),
        ("other/x/datarecorder/a.csv", b"Timestamp\n1\n"),
    ]
    truncated_files = [(path, content[:40]) for path, content in files[::2]]
    base_time = SESSION_STARTS[-1]
    deliveries = [(base_time, file) for file in truncated_files + files]
    deliveries += [(base_time - timedelta(days=1), file) for file in truncated_files]
    deliveries.append(
        (base_time + timedelta(days=1), ("data/007/USB_Lascar/one.csv", b""))
    )
    return [
        {"file_id": -index, "file_path": path, "delivered_at": time, "content": content}
        for index, (time, (path, content)) in enumerate(reversed(deliveries))
    ]
