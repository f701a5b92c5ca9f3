"""Timesheet reshaping on generated grids (all made up for this test) against a brute-force
reading of the rules: header in sheet row 3, last row dropped, spacers 1, 3 and 4
skipped, labels matched exactly, blank hours 0, a bad label or hours text rejects the file."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from turfstat.operators.grid import reshape_timesheets

LABELS = ["TUE", "WED", "THU", "FRI", "SAT", "REG", "OT1", "OT2", "OT3", "UNPAID", "TOTAL"]
OUT = ["tue", "wed", "thur", "fri", "sat", "reg", "ot1", "ot2", "ot3", "unpaid", "total"]
HOURS = st.sampled_from([None, "", "8", " 7.5 ", "0.5", "10", "x", "1,5"])
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
WEEK = dt.date(2024, 3, 3)


@st.composite
def sheet(draw, n):
    labels = list(LABELS)
    if draw(st.booleans()):
        i, j = labels.index("OT3"), labels.index("UNPAID")
        labels[i], labels[j] = labels[j], labels[i]
    if draw(st.integers(0, 5)) == 0:
        labels[draw(st.integers(0, len(labels) - 1))] = "OT 3"
    header = ["Emp", "x1", "Employee", "x3", "x4", "S", "M"] + labels
    rows = [["Weekly Hours"], ["dates"], header]
    for _ in range(draw(st.integers(0, 4))):
        code = draw(st.sampled_from(["A1", "", None]))
        name = draw(st.sampled_from(['"Doe, Jane"', "Roe. Rick", "", None]))
        rows.append([code, "", name, None, ""] + [draw(HOURS) for _ in range(2 + len(labels))])
    rows.append(["Totals"])
    return f"fieldops/b/stwtfin/work_hours_file{n}.xlsx", rows


def brute(files):
    out, rejected = Counter(), set()
    for path, rows in files:
        header = rows[2]
        pos = {}
        for name, label in zip(OUT, LABELS):
            hits = [i for i, c in enumerate(header) if c == label and i not in (1, 3, 4)]
            pos[name] = hits[0] if hits else None
        if any(p is None for p in pos.values()):
            rejected.add(path)
            continue
        lines, bad = [], False
        for idx, cells in enumerate(rows[3:-1], start=4):
            def cell(i):
                return cells[i] if i < len(cells) else None
            hours = {"sun": cell(5), "mon": cell(6), **{n: cell(p) for n, p in pos.items()}}
            vals = {}
            for n, t in hours.items():
                if t is None or t == "":
                    vals[n] = 0.0
                elif NUMBER.fullmatch(t.strip(" ")):
                    vals[n] = float(t.strip(" "))
                else:
                    bad = True
            code, name = cell(0), cell(2)
            lines.append((code if code else "0", name if name else "0", idx,
                          tuple(vals.get(n) for n in ["sun", "mon"] + OUT)))
        if bad:
            rejected.add(path)
        else:
            out.update((path,) + line for line in lines)
    return out, rejected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 9), min_size=1, max_size=3, unique=True).flatmap(
    lambda ns: st.tuples(*[sheet(n) for n in ns])))
def test_reshape_matches_rules(spark, files):
    grid = spark.createDataFrame([(p, i + 1, cells) for p, rows in files for i, cells in enumerate(rows)],
                                 "source_file string, row_idx bigint, cells array<string>")
    routed = spark.createDataFrame([(p, WEEK) for p, _ in files], "path string, week_start date")
    rows, rejected = reshape_timesheets(grid, routed)
    got = Counter((r["source_file"], r["emp_code"], r["name"], r["row_idx"],
                   tuple(r[c] for c in ["sun", "mon"] + OUT)) for r in rows.collect())
    want, want_rejected = brute(files)
    assert got == want
    assert {r["source_file"] for r in rejected.collect()} == want_rejected
