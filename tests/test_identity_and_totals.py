"""Renamed lines and companies, and amounts recovered from totals, against plain Python."""

from __future__ import annotations

import datetime
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

import brute_force as B
import pyarrow.parquet as pq
import pytest
from compare import norm
from folders import data_dir

from ledgerloom import jobs
from ledgerloom.operators import totals
from ledgerloom.plans import identity
from ledgerloom.schemas import K, SAVED_FACTS, STATEMENT_ROWS


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def expected(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def renamed_lines(rows: list[dict], min_periods: int = 3) -> list[tuple]:
    """Compares all pairs of labels of each statement."""
    values = defaultdict(list)
    for page_id, prs in B.by_page(B.distinct_rows(rows)).items():
        header = next((r for r in prs if B.is_header(r["cells"])), None)
        if header is None or sum(1 for r in prs if B.compact(r["cells"])) < 5:
            continue
        for r in prs:
            kept = B.compact_keep_blanks(r["cells"])
            if r["row_no"] > header["row_no"] and kept and not B.is_header(r["cells"]):
                for period, value in zip(B.compact(header["cells"]), kept[1:]):
                    if B.parse_amount(value):
                        place = (-r["page_no"], r["fetched_at"])
                        values[tuple(r[c] for c in K), kept[0]].append((page_id, period, B.parse_amount(value), place))
    labels = defaultdict(list)
    for key, label in values:
        labels[key].append(label)
    out = []
    for key, own in labels.items():
        for a, b in itertools.combinations(own, 2):
            x, y = values[key, a], values[key, b]
            amounts = lambda side, period: {v[2] for v in side if v[1] == period}
            shared = {v[1] for v in x} & {v[1] for v in y}
            alike = len(shared) >= min_periods and all(amounts(x, p) & amounts(y, p) for p in shared)
            if alike and not {v[0] for v in x} & {v[0] for v in y}:
                old, new = sorted((a, b), key=lambda label: (max(v[3] for v in values[key, label]), label))
                out.append((*key, old, new, len(shared), min(v[3][1] for v in values[key, new])))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_renamed_lines_match_comparison_of_all_labels(spark, folder):
    root = data_dir(folder)
    want = renamed_lines(pq.read_table(f"{root}/statement_rows.parquet").to_pylist())
    assert rows_of(jobs.match_renamed_lines(spark, root)) == expected(want)


def test_relabelled_line_is_found_among_equal_amounts(spark):
    # Made-up pages: "Sales" became "Revenue"; "Tax" only looks like it in two of three periods.
    t = datetime.datetime(2025, 6, 1)
    header = ["Rs.", "Mar 24", "Mar 23", "Mar 22"]
    old = [header, ["Sales", "1", "2", "3"], ["Stock", "7", "8", "9"], ["Wages", "4", "4", "4"], ["Rent", "5", "5", "5"]]
    new = [header, ["Revenue ", "1.00", "2", "3"], ["Tax", "7", "8", "1"], ["Wages", "4", "4", "4"], ["Hire", "5", "--", "5"]]
    rows = [
        (page_id, "acme", "standalone", "profit_loss", 0, t + datetime.timedelta(days=page_id), k, cells)
        for page_id, page in ((1, old), (2, new), (3, new))
        for k, cells in enumerate(page)
    ]
    df = spark.createDataFrame(rows + rows[:3], STATEMENT_ROWS)
    key = ("acme", "standalone", "profit_loss")
    want = [(*key, "Sales", "Revenue", 3, t + datetime.timedelta(days=2))]
    assert rows_of(identity.match_renamed_lines(df)) == expected(want)
    assert identity.match_renamed_lines(df.limit(0)).count() == 0
    assert expected(renamed_lines([r.asDict() for r in df.collect()])) == expected(want)


def company_groups(pages: list[tuple], links: list[str]) -> list[tuple]:
    """Joins groups of keys one by one."""
    group, by_code = {}, {}

    def join(a, b):
        both = group.setdefault(a, {a}) | group.setdefault(b, {b})
        for key in both:
            group[key] = both

    for company, url in [*pages, *((None, url) for url in links)]:
        parts = (url or "").split("?")[0].split("/")
        key, code = (parts[k] if len(parts) > k else "" for k in (6, 7))
        for name in filter(None, (company, key)):
            join(name, name)
        if company and key:
            join(company, key)
        if key and code:
            join(key, by_code.setdefault(code, key))
    return [(key, min(keys), len(keys)) for key, keys in group.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_keys_match_plain_grouping(spark, folder):
    root = data_dir(folder)
    pages = pq.read_table(f"{root}/statement_pages.parquet", columns=["company", "url"]).to_pylist()
    links = [r.url for r in jobs.unwrap_result_url(spark, root).collect()]
    want = company_groups([(p["company"], p["url"]) for p in pages], links)
    assert rows_of(jobs.same_company_keys(spark, root)) == expected(want)


def test_renamed_companies_are_joined_through_chains(spark):
    # Made-up companies: each was renamed once, keeping the code that the next one's address has too.
    url = "https://quotes.example/a/b/c/{}/{}?x=/1/2"
    pages = [(f"k{n:02}", url.format(f"k{n + 1:02}", f"C{n // 2}")) for n in range(20)]
    pages += [("alone", None), ("", url.format("", "C1")), ("short", "https://quotes.example/a"), ("no-code", url.format("zz", ""))]
    links = [url.format("found", "C3"), None, "/x"]
    got = identity.same_company_keys(
        spark.createDataFrame(pages, "company string, url string"), spark.createDataFrame([(x,) for x in links], "url string")
    )
    want = company_groups(pages, links)
    assert ("k07", "found", 22) in want and ("alone", "alone", 1) in want and ("zz", "no-code", 2) in want
    assert rows_of(got) == expected(want)


def recovered(saved: list[dict]) -> list[tuple]:
    """Applies the rules to each statement period until nothing changes."""
    last = defaultdict(dict)
    for r in sorted(saved, key=lambda r: r["line_no"]):
        if r["period_no"] is not None:
            last[*(r[c] for c in K), r["period_no"]][r["label"]] = None if r["filled"] else r["amount"]
    out = []
    for key, amounts in last.items():
        known = {label: a for label, a in amounts.items() if a is not None}
        for round_no in itertools.count(1):
            new = {}
            for rule_no, rule in enumerate(totals.TOTAL_RULES, 1):
                missing = [x for x in (rule.total, *rule.parts) if x not in known]
                if rule.statement == key[2] and len(missing) == 1:
                    parts = sum(known.get(p, 0) for p in rule.parts)
                    new.setdefault(missing[0], (parts if missing[0] == rule.total else known[rule.total] - parts, rule_no))
            if not new:
                break
            out += [(*key, label, amount, rule_no, round_no) for label, (amount, rule_no) in new.items()]
            known |= {label: amount for label, (amount, _) in new.items()}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recovered_amounts_match_plain_rounds(spark, folder):
    root = data_dir(folder)
    want = recovered(pq.read_table(f"{root}/saved_facts.parquet").to_pylist())
    assert want and rows_of(jobs.infer_missing_amounts(spark, root)) == expected(want)


def test_recovered_amounts_complete_other_totals(spark):
    # Made-up balance sheet: total assets follow from the liabilities, then current assets from both.
    fields = [f.name for f in SAVED_FACTS.fields]
    base = dict.fromkeys(fields) | {"company": "acme", "basis": "standalone", "statement": "balance_sheet", "period_no": 0, "filled": False}
    lines = [("Total Capital And Liabilities", "10.5", False), ("Total Non-Current Assets", "4", False), ("Total Assets", "0", True)]
    rows = [base | {"line_no": k, "label": label, "amount": Decimal(a), "filled": f} for k, (label, a, f) in enumerate(lines)]
    got = totals.infer_missing_amounts(spark.createDataFrame([tuple(r[c] for c in fields) for r in rows], SAVED_FACTS)).collect()
    assert sorted((r.label, str(r.amount), r.rule_no, r.round) for r in got) == [
        ("Total Assets", "10.5000", 2, 1),
        ("Total Current Assets", "6.5000", 1, 2),
    ]
