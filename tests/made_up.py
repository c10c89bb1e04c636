"""Small synthetic input tables covering edge cases. All data, including the malformed uploads, is generated for tests."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gustline.functions.times import to_hour_code
from gustline.models.settings import STANDARD_INPUTS
from gustline.names import MEASURES, METERED_FARMS
from gustline.sources.readers import INPUT_SCHEMAS

HOUR = timedelta(hours=1)
NAN = float("nan")
INVALID_DATES = (
    None,
    0,
    -2011010100,
    20110101,
    2011023000,
    2011022900,
    2011130100,
    2011010124,
    2011000100,
    20110101000,
)

# Site ID -> (start time, number of hours, farms). Live site 2 runs past the end of the modelled period.
LIVE_SITES = {
    1: (datetime(2010, 12, 14), 600, ("wp1", "wp2")),
    2: (datetime(2012, 6, 10), 372, ("wp1", "wp7", "WP1")),
    3: (datetime(2009, 7, 1), 72, ("wp3", "wp 3/ä%", "")),
}
ARCHIVED_SITES = {
    11: (datetime(2010, 12, 5), 900, ("wp1", "wp2", "wp3")),
    12: (datetime(2010, 12, 10), 800, ("wp1", "wp2", "wp7", "wp2 ")),
    13: (datetime(2009, 12, 31), 30, ("wp4",)),
    14: (datetime(2012, 1, 1), 1, ("wp5",)),
}

Rows = list[dict]


def tables() -> dict[str, Rows]:
    """Generate all six input tables, with duplicate rows and in random order."""
    rng = np.random.default_rng(7)
    base_tables = {
        "wind_forecasts": _generate_forecast_lines(rng),
        "power_wide": _generate_meter_lines(rng),
        "farm_hours": _generate_farm_hours(rng),
        "prior_predictions": _generate_prior_predictions(rng),
        "score_uploads": _generate_uploads(rng),
    }
    with_duplicates = {
        name: rows + rows[::17] + rows[:1] * 40 for name, rows in base_tables.items()
    }
    with_duplicates["test_hours"] = _generate_test_hours()
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in with_duplicates.items()
    }


def deliver(folder: Path | str, table_name: str, rows: Rows) -> None:
    """Atomically append a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def _simulate_wind_speed(site_id: int, valid_at: datetime) -> float:
    hours = (valid_at - datetime(2009, 1, 1)) / HOUR + 37 * site_id
    return 6 + 3.5 * np.sin(hours / 9) + 2 * np.sin(hours / 31)


def _generate_measures(rng: np.random.Generator, speed: float) -> dict:
    speed = max(speed + rng.normal(0, 0.4), 0)
    direction = rng.uniform(0, 360)
    values = (
        speed * np.sin(np.radians(direction)),
        speed * np.cos(np.radians(direction)),
        speed,
        direction,
    )
    return {
        name: round(float(value), 2)
        for name, value in zip(MEASURES, values, strict=True)
    }


def _simulate_power(rng: np.random.Generator, speed: float) -> float:
    return round(float(np.clip((speed / 12) ** 2 + rng.normal(0, 0.03), 0, 1)), 3)


def _is_unmetered(valid_at: datetime) -> bool:
    hours = (valid_at - datetime(2011, 1, 1, 1)) // HOUR
    return hours >= 0 and hours % 84 < 48


def _add_row_ids(rows: Rows, id_column: str) -> Rows:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows)]


def _generate_forecast_lines(rng: np.random.Generator) -> Rows:
    lines = []
    for site, (start, hours, farms) in LIVE_SITES.items():
        # Simulate one missing forecast run and one off-schedule run.
        issue_times = [
            start + hour * HOUR for hour in (*range(0, hours, 12), 30) if hour != 240
        ]
        for farm in farms:
            for issued_at in issue_times:
                run = {
                    "site_id": site,
                    "windfarm": farm,
                    "issue_date": to_hour_code(issued_at),
                    "received_at": issued_at + HOUR,
                }
                for lead in range(1, 49):
                    lines.append(
                        {
                            **run,
                            "hors": lead,
                            **_generate_measures(
                                rng, _simulate_wind_speed(site, issued_at + lead * HOUR)
                            ),
                        }
                    )
    overrides = (
        {"ws": 7.77},
        {"ws": None},
        {"ws": NAN},
        {"u": None},
        {"ws": -1.0},
        {"ws": 99.99},
        {"wd": 360.0},
    )
    delays = (0 * HOUR, HOUR, -HOUR, 15_000 * HOUR)
    revisions = [
        {
            **line,
            **overrides[n % len(overrides)],
            "received_at": line["received_at"] + delays[n % len(delays)],
        }
        for n, line in enumerate(lines[::29])
        if line["site_id"] != 1 or n % len(delays) < 3
    ]
    invalid_lines = [{**lines[0], "issue_date": date} for date in INVALID_DATES]
    invalid_lines += [
        {**lines[0], "hors": lead} for lead in (None, 0, -3, 49, 2**31 - 1)
    ]
    invalid_lines += [{**lines[0], "site_id": 4, "issue_date": None, "hors": None}]
    return _add_row_ids(lines + revisions + invalid_lines, "line_id")


def _generate_meter_lines(rng: np.random.Generator) -> Rows:
    lines = []
    for site, (start, hours, _) in LIVE_SITES.items():
        for valid_at in (
            start + hour * HOUR for hour in range(hours) if hour % 97 != 5
        ):
            metered = () if _is_unmetered(valid_at) else METERED_FARMS
            readings = dict.fromkeys(METERED_FARMS) | {
                farm: _simulate_power(rng, _simulate_wind_speed(site, valid_at))
                for farm in metered
            }
            lines.append(
                {
                    "site_id": site,
                    "valid_date": to_hour_code(valid_at),
                    **readings,
                    "received_at": valid_at + HOUR,
                }
            )
    overrides = ({"wp1": 1.02}, {"wp1": None}, {"wp2": NAN}, {"wp1": -1.0}, {})
    corrections = [
        {
            **line,
            **overrides[n % len(overrides)],
            "received_at": line["received_at"] + (n % 3 - 1) * HOUR,
        }
        for n, line in enumerate(lines[::23])
    ]
    return _add_row_ids(
        lines
        + corrections
        + [{**lines[0], "valid_date": date} for date in INVALID_DATES],
        "line_id",
    )


def _generate_test_hours() -> Rows:
    rows = [
        {"site_id": site, "valid_date": to_hour_code(start + hour * HOUR)}
        for site, (start, hours, _) in (LIVE_SITES | ARCHIVED_SITES).items()
        for hour in range(hours + 100)
        if _is_unmetered(start + hour * HOUR) and hour % 11
    ]
    return _add_row_ids(
        rows
        + rows[::9]
        + [{"site_id": 1, "valid_date": date} for date in INVALID_DATES],
        "test_id",
    )


def _generate_farm_hours(rng: np.random.Generator) -> Rows:
    edge_cases = {
        **{
            hour: {"wd": direction}
            for hour, direction in enumerate(
                (0.0, 15.0, 180.0, 270.0, 345.0, 360.0, -5.0, 400.0), 3
            )
        },
        **{
            hour: {"ws": speed}
            for hour, speed in enumerate((0.0, -1.0, 99.99, None, NAN), 12)
        },
        20: {"wd": None, "u": NAN, "hors": None},
        **{
            hour: {"wp": power}
            for hour, power in enumerate((-1.0, -0.1, -0.004, 1.02, NAN, None), 300)
        },
        **dict.fromkeys(range(400, 430), {"ws": 5.5}),
    }
    rows = []
    for site, (start, hours, farms) in ARCHIVED_SITES.items():
        for farm in farms:
            for hour in (hour for hour in range(hours) if hour % 101 != 50):
                valid_at = start + hour * HOUR
                speed, key = _simulate_wind_speed(site, valid_at), {
                    "site_id": site,
                    "windfarm": farm,
                    "valid_at": valid_at,
                }
                power = (
                    None
                    if _is_unmetered(valid_at) or farm == "wp7"
                    else _simulate_power(rng, speed)
                )
                outage = (
                    dict.fromkeys(MEASURES)
                    if farm == "wp3" and 500 <= hour < 720
                    else {}
                )
                base_row = {
                    **key,
                    "hors": hour % 12 + 1,
                    **_generate_measures(rng, speed),
                    "wp": power,
                }
                rows.append(
                    base_row
                    | (edge_cases.get(hour, {}) if farm != "wp7" else {})
                    | outage
                )
    return rows


def _generate_prior_predictions(rng: np.random.Generator) -> Rows:
    rows = []
    for site, (start, hours, _) in {**ARCHIVED_SITES, 15: ARCHIVED_SITES[13]}.items():
        for hour in (hour for hour in range(hours + 5) if hour % 13 and site != 14):
            valid_at = start + hour * HOUR
            predictions = {
                farm: _simulate_power(rng, _simulate_wind_speed(site, valid_at))
                for farm in METERED_FARMS
            } | {"wp6": None}
            overrides = {
                3: {"wp1": None},
                4: {"wp1": NAN},
                5: {"wp2": 1.3},
                6: {"wp2": -0.2},
            }.get(hour % 40, {})
            rows.append(
                {"site_id": site, "valid_at": valid_at, **predictions, **overrides}
            )
    return rows


def _generate_uploads(rng: np.random.Generator) -> Rows:
    header = ["date", "wp", "windfarm", *STANDARD_INPUTS]

    def make_csv(
        columns: list[str] = header,
        n_rows: int = 4,
        newline: str = "\n",
        **second_row_overrides: str,
    ) -> str:
        lines = [",".join(columns)]
        for i in range(n_rows):
            speed = rng.uniform(1, 11)
            row = {name: f"{rng.uniform(0, 1):.4f}" for name in columns}
            row |= {
                "ws": f"{speed:.2f}",
                "ws_log": f"{np.log1p(speed):.5f}",
                "ws_frac": f"{1 / (1 + speed):.3e}",
            }
            row |= {
                "date": f"2012-01-01 {i:02d}:00:00",
                "wp": str(_simulate_power(rng, speed)),
                "windfarm": "wp1",
            }
            lines.append(
                ",".join(
                    (row | (second_row_overrides if i == 1 else {}))[name]
                    for name in columns
                )
            )
        return newline.join(lines) + newline

    bodies = [
        *(
            make_csv(n_rows=20),
            make_csv(newline="\r\n"),
            make_csv(newline="\n\n"),
            "\n" + make_csv().rstrip(),
            make_csv(header[::-1]),
        ),
        *(
            make_csv(header[1:]),
            make_csv(header[2:]),
            make_csv([*header, "remark"], remark="calm; clear"),
            make_csv([*header, "ws"]),
        ),
        *(make_csv(windfarm=name) for name in ("wp9", "WP1", " wp1", "")),
        *(make_csv(wp=value, date="") for value in ("", "n/a", "NaN")),
        *(
            make_csv(ws=value)
            for value in (
                "+5.",
                ".5e1",
                "",
                " 5",
                "NaN",
                "inf",
                "1e999",
                "5d",
                "0x5",
                "٥",
                "5,5",
            )
        ),
        *(
            None,
            "",
            "\r\n",
            make_csv(n_rows=0),
            make_csv(header[:-1]),
            make_csv(header[3:]),
            make_csv().replace(",", ";"),
            make_csv()[:-30],
        ),
    ]
    files = [("features.csv", body) for body in bodies] + [
        (name, make_csv()) for name in (None, "a.CSV", "a.csv ", "csv")
    ]
    timestamps = (datetime(2012, 3, 1) + 5 * i * HOUR for i in count())
    return [
        {
            "upload_id": upload_id,
            "site_id": 11 + upload_id % 2,
            "file_name": name,
            "received_at": next(timestamps),
            "body": body,
        }
        for upload_id, (name, body) in enumerate(files)
    ]
