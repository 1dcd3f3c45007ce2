"""Plain-Python statements of what the statement jobs compute, for tests.

Everything here works on lists of dicts, one key at a time, with loops
written for clarity rather than speed; the tests compare the Spark jobs with
these on small tables.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

# Unicode White_Space characters, the set stripped from cells.
SPACE = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
PERIOD = re.compile(r"[A-Z][a-z]{2} [0-9]{2}")
NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
STATEMENTS = ["balance_sheet", "profit_loss", "cash_flow", "ratios"]


def strip(s):
    return None if s is None else s.strip(SPACE)


def parse_amount(raw, remove_commas=True):
    if raw is None:
        return None
    s = raw.replace(",", "") if remove_commas else raw
    if not NUMBER.fullmatch(s):
        return None
    d = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 16 else None


def compact(cells):
    return [c for c in (strip(x) for x in cells) if c]


def compact_keep_blanks(cells):
    s = [strip(x) for x in cells]
    idx = [i for i, c in enumerate(s) if c]
    return s[idx[0] : idx[-1] + 1] if idx else []


def is_header(cells):
    return any(PERIOD.fullmatch(strip(c) or "") for c in cells)


def distinct_rows(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["page_id"], r["row_no"]), r)
    return list(seen.values())


def current_rows(rows):
    """Rows of the current fetch of every page, each once."""
    rows = distinct_rows(rows)
    best = {}
    for r in rows:
        page = (r["company"], r["basis"], r["statement"], r["page_no"])
        cand = (r["fetched_at"], r["page_id"])
        if page not in best or cand > best[page]:
            best[page] = cand
    keep = {v[1] for v in best.values()}
    return [r for r in rows if r["page_id"] in keep]


def by_page(rows):
    pages = defaultdict(list)
    for r in rows:
        pages[r["page_id"]].append(r)
    for v in pages.values():
        v.sort(key=lambda r: r["row_no"])
    return pages


def locate(page_rows, anchors):
    """anchor_no -> first row_no holding it."""
    found = {}
    for r in page_rows:
        cells = [strip(c) for c in r["cells"]]
        for a in anchors:
            hit = any(c.startswith(a["label"]) for c in cells) if a["is_footer"] else a["label"] in cells
            if hit and a["anchor_no"] not in found:
                found[a["anchor_no"]] = r["row_no"]
    return found


def prepared_keys(rows, anchor_rows, min_rows=5):
    """Per statement key, its usable pages with cleaned, sectioned rows."""
    anchors = defaultdict(list)
    for a in anchor_rows:
        anchors[a["statement"]].append(a)
    keys = defaultdict(list)
    for page_id, prs in by_page(current_rows(rows)).items():
        r0 = prs[0]
        nonempty = sum(1 for r in prs if compact(r["cells"]))
        headers = [r for r in prs if is_header(r["cells"])]
        if nonempty < min_rows or not headers:
            continue
        first = headers[0]
        found = locate(prs, anchors[r0["statement"]])
        footer_nos = {a["anchor_no"] for a in anchors[r0["statement"]] if a["is_footer"]}
        keys[(r0["company"], r0["basis"], r0["statement"])].append(
            dict(page_id=page_id, page_no=r0["page_no"], rows=prs, header=first,
                 periods=compact(first["cells"]), found=found, footer_nos=footer_nos)
        )
    out = {}
    for k, pages in keys.items():
        pages.sort(key=lambda p: p["page_no"])
        common = set.intersection(*[set(p["found"]) for p in pages])
        for p in pages:
            cuts = sorted(
                (row, no) for no, row in p["found"].items() if no in common and no not in p["footer_nos"]
            )
            footer_rows = [p["found"][n] for n in p["footer_nos"] if n in p["found"]]
            footer = min(footer_rows) if footer_rows else None
            kept = []
            for r in p["rows"]:
                cells = r["cells"]
                if not compact(cells) or any("12 mths" in c for c in cells):
                    continue
                if is_header(cells) and r["row_no"] != p["header"]["row_no"]:
                    continue
                if footer is not None and r["row_no"] >= footer:
                    continue
                section = 0
                for row, no in cuts:
                    if row <= r["row_no"]:
                        section = no
                kept.append(dict(row_no=r["row_no"], cells=cells, section_no=section))
            p["kept"] = kept
        out[k] = dict(pages=pages, common=common)
    return out


def lines_of(prepared):
    """Per key: lines (section, label, occurrence) -> {page_no: values} and lead ranks."""
    result = {}
    for k, info in prepared.items():
        pages = info["pages"]
        lines = {}
        for rank, p in enumerate(pages):
            firsts = {}
            for r in p["kept"]:
                firsts.setdefault(r["section_no"], r["row_no"])
            seen = defaultdict(int)
            for r in p["kept"]:
                if r["row_no"] == p["header"]["row_no"]:
                    continue
                kept = compact_keep_blanks(r["cells"])
                label = kept[0]
                seen[(r["section_no"], label)] += 1
                key = (r["section_no"], label, seen[(r["section_no"], label)])
                entry = lines.setdefault(key, dict(values={}, lead=2))
                entry["values"][p["page_no"]] = kept[1:]
                if firsts[r["section_no"]] == r["row_no"] and rank < 2:
                    entry["lead"] = min(entry["lead"], rank)
        order = sorted(lines, key=lambda x: (x[0], lines[x]["lead"], x[1].encode("utf-8"), x[2]))
        result[k] = (pages, lines, order)
    return result


def build_statements(rows, anchor_rows):
    """Rows (tuples in the statement column order) of the default merge."""
    out = []
    for k, (pages, lines, order) in lines_of(prepared_keys(rows, anchor_rows)).items():
        slots, names = [], set()
        for p in pages:
            for pos, period in enumerate(p["periods"]):
                if period not in names:
                    names.add(period)
                    slots.append((period, p["page_no"], pos))
        for line_no, key in enumerate(order, start=1):
            values = lines[key]["values"]
            section, label, occ = key
            if all(len(v) == 0 for v in values.values()):
                out.append((*k, section, label, occ, line_no, None, None, None, None, False))
                continue
            for period_no, (period, page_no, pos) in enumerate(slots):
                if page_no in values:
                    v = values[page_no]
                    raw = v[pos] if pos < len(v) and v[pos] != "" else None
                    out.append((*k, section, label, occ, line_no, period_no, period, raw, parse_amount(raw), False))
                else:
                    out.append((*k, section, label, occ, line_no, period_no, period, None, Decimal("0.0000"), True))
    return out


def build_statements_outer(rows, anchor_rows):
    """Rows of the merge that takes headers by position and leaves gaps empty."""
    prepared = prepared_keys(rows, anchor_rows)
    keys = defaultdict(list)
    for prs in by_page(current_rows(rows)).values():
        k = tuple(prs[0][c] for c in ("company", "basis", "statement"))
        left = {}
        for r in prs:
            if compact(r["cells"]):
                left.setdefault(tuple(compact(r["cells"])), r["row_no"])
        if len(left) < 2:
            continue
        periods, body = [*left][1], [*left.items()][2:]
        anchors = [a for a in anchor_rows if a["statement"] == k[2]]
        found, footers = locate(prs, anchors), {a["anchor_no"] for a in anchors if a["is_footer"]}
        common = prepared[k]["common"] if k in prepared else set()
        end = min([row for no, row in found.items() if no in footers], default=float("inf"))
        cuts = [(row, no) for no, row in found.items() if no in common - footers]
        lines, seen, sections = {}, defaultdict(int), set()
        for cells, row_no in body:
            if cells[0] == periods[0] or row_no >= end:
                continue
            section = max([cut for cut in cuts if cut[0] <= row_no], default=(0, 0))[1]
            seen[section, cells[0]] += 1
            line = (cells[0], seen[section, cells[0]])
            lines.setdefault(line, []).append((section, section not in sections, cells[1:]))
            sections.add(section)
        keys[k].append((prs[0]["page_no"], periods, lines))
    out = []
    for k, pages in keys.items():
        pages.sort(key=lambda p: p[0])
        slots, merged = {}, defaultdict(list)
        for page_no, periods, _ in pages:
            for pos, period in enumerate(periods):
                slots.setdefault(period, (page_no, pos))
        for rank, (page_no, _, lines) in enumerate(p for p in pages if p[2]):
            for line, entries in lines.items():
                merged[line] += [(section, min(rank, 2) if lead else 2, page_no, values) for section, lead, values in entries]
        order = sorted(merged, key=lambda x: (min(e[0] for e in merged[x]), min(e[1] for e in merged[x]), x[0].encode(), x[1]))
        for line_no, line in enumerate(order, 1):
            entries = merged[line]
            head = (*k, min(e[0] for e in entries), *line, line_no)
            if not any(e[3] for e in entries):
                out.append((*head, None, None, None, None, False))
                continue
            for period_no, (period, (page_no, pos)) in enumerate(slots.items()):
                values = min(((e[0], e[3]) for e in entries if e[2] == page_no), key=lambda e: e[0], default=(0, ()))[1]
                raw = values[pos] if pos < len(values) else None
                out.append((*head, period_no, period, raw, parse_amount(raw), False))
    return out


def order_lines(rows, anchor_rows):
    out = []
    for k, (_, _, order) in lines_of(prepared_keys(rows, anchor_rows)).items():
        for line_no, (section, label, occ) in enumerate(order, start=1):
            out.append((*k, section, label, occ, line_no))
    return out


def common_anchors(rows, anchor_rows):
    labels = {(a["statement"], a["anchor_no"]): a["label"] for a in anchor_rows}
    return [(*k, no, labels[(k[2], no)]) for k, info in prepared_keys(rows, anchor_rows).items() for no in info["common"]]


def assign_sections(rows, anchor_rows):
    return [
        (p["page_id"], r["row_no"], r["section_no"])
        for info in prepared_keys(rows, anchor_rows).values()
        for p in info["pages"]
        for r in p["kept"]
    ]


def statement_revisions(rows, anchor_rows):
    """Every reported amount with the times between which it stood on its page."""
    footers = defaultdict(list)
    for a in anchor_rows:
        if a["is_footer"]:
            footers[a["statement"]].append(a)
    fetches = defaultdict(dict)
    for page_id, prs in by_page(distinct_rows(rows)).items():
        r = prs[0]
        at_time = fetches[r["company"], r["basis"], r["statement"], r["page_no"]]
        if page_id > at_time.get(r["fetched_at"], (-1,))[0]:
            at_time[r["fetched_at"]] = (page_id, prs)
    out = []
    for page, at_time in fetches.items():
        counted = []
        for fetched_at, (_, prs) in sorted(at_time.items()):
            header = next((r for r in prs if is_header(r["cells"])), None)
            if header is None or sum(1 for r in prs if compact(r["cells"])) < 5:
                continue
            found = locate(prs, footers[page[2]])
            periods = compact(header["cells"])
            values, seen = {}, defaultdict(int)
            for r in prs:
                kept = compact_keep_blanks(r["cells"])
                after = r["row_no"] > header["row_no"] and not any(r["row_no"] >= f for f in found.values())
                if not after or not kept or is_header(r["cells"]) or any("12 mths" in c for c in r["cells"]):
                    continue
                own = {p: kept[k + 1] for k, p in reversed(list(enumerate(periods))) if k + 1 < len(kept)}
                own = {p: v for p, v in own.items() if v and kept[periods.index(p) + 1 :][:1] == [v]}
                seen[kept[0]] += bool(own)
                values |= {(kept[0], seen[kept[0]], p): parse_amount(v) for p, v in own.items()}
            counted.append((fetched_at, values))
        open_runs = {}
        for fetched_at, values in [*counted, (None, {})]:
            for line in [x for x, (amount, _) in open_runs.items() if x not in values or values[x] != amount]:
                amount, since = open_runs.pop(line)
                out.append((*page, *line, amount, since, fetched_at))
            for line, amount in values.items():
                open_runs.setdefault(line, (amount, fetched_at))
    return out
