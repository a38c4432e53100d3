"""Near-duplicate vectors and url verdicts, on small tables with odd rows."""

import numpy as np
import pytest
from brute import components

from canopy.llm import embedding_dedup, host_reputation

RULES = {"com/": "allow", "shop.com/x/": "block", "www.shop.com/x/": "allow"}


@pytest.mark.parametrize(("block_rows", "cell_rows"), [(embedding_dedup.BLOCK_ROWS, embedding_dedup.CELL_ROWS), (7, 100), (7, 2)])
def test_vectors_link_as_by_brute_force(spark, block_rows, cell_rows):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 12))
    rows = [(k, [float(np.float32(v)) for v in centres[k % 6] + rng.normal(scale=0.09, size=12)], k % 2 if k % 11 else None) for k in range(90)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0, None, *[0.0] * 10], [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0], []]
    rows += [(100 + k, v, 0) for k, v in enumerate(odd)] + [(200 + k, rows[1][1], 1) for k in range(5)]
    usable = {k: (np.array(v, float), label) for k, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}

    def linked(a, b):
        if a == b or a not in usable or b not in usable:
            return False
        (x, p), (y, q) = usable[a], usable[b]
        return p == q and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.98

    keys = [k for k, *_ in rows]
    root = components(keys, linked)
    want = {k: (sum(linked(k, o) for o in keys), root[k], root[k] == k) for k in keys}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = embedding_dedup.near_duplicate_vectors(table, block_rows=block_rows, cell_rows=cell_rows).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == want
    assert embedding_dedup.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("dims", [1, 3, 5])
def test_close_vectors_meet_once(dims):
    rng = np.random.default_rng(dims)
    points = rng.uniform(-1, 1, size=(300, dims)) * 0.3
    own, row, cell = embedding_dedup.cells_near(points, 0.2)
    visits = set(zip(row.tolist(), cell.tolist(), strict=True))
    for i in range(300):
        for j in range(i):
            meetings = (own[i] == own[j]) + ((i, own[j]) in visits) + ((j, own[i]) in visits)
            assert meetings <= 1
            assert meetings == 1 or np.linalg.norm(points[i] - points[j]) > 0.2


def test_rules_and_reputation(spark):
    urls = {
        1: ("http://WWW.Shop.com/x/1?q=/", "www.shop.com", "/x/1", "www.shop.com/x/", "allow"),
        2: ("http://a.shop.com/x/#top", "a.shop.com", "/x/", "shop.com/x/", "block"),
        3: ("ftp://shop.com", "shop.com", "", None, "allow"),
        4: ("no scheme", "", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("http://notshop.com/x/", "notshop.com", "/x/", "com/", "allow"),
    }
    rows = [(k, u[0]) for k, u in urls.items()]
    rows += [(1000 + k, f"http://bad.net/{k}") for k in range(60)] + [(2000 + k, f"http://good.org/{100 + k}") for k in range(60)]
    outcomes = spark.createDataFrame([(k, k >= 100) for k in [*range(50), *range(100, 150)]], "outcome_id bigint, good boolean")
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    got = {r["page_id"]: r for r in host_reputation.judge_urls(pages, outcomes, RULES).collect()}
    assert len(got) == len(rows)
    assert {k: (got[k]["host"], got[k]["path"], got[k]["rule"], got[k]["verdict"]) for k in urls} == {k: u[1:] for k, u in urls.items()}
    assert {got[k]["verdict"] for k in range(1000, 1060)} == {"block"}
    assert {got[k]["verdict"] for k in range(2000, 2060)} == {"allow"}
    assert host_reputation.judge_urls(pages.where("page_id < 0"), outcomes, RULES).count() == 0


def test_sites_under_a_suffix_of_two_labels_have_their_own_reputation(spark):
    sites = {"bad.co.uk": False, "good.co.uk": True}
    rows = [(f"h{k}.{site}", good) for site, good in sites.items() for k in range(20) for _ in range(5)]
    rows += [(f"new.{site}", None) for site in sites] + [("10.0.3.4", False)] * 40 + [("10.9.3.4:80", None)]
    share = {r["host"]: r["share"] for r in host_reputation.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert len(share) == 44
    assert share["new.bad.co.uk"] < 0.3 and share["new.good.co.uk"] > 0.7


def test_registered_domains(spark):
    want = {
        "a.b.shop.co.uk:80": ("co.uk", "shop.co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "www.shop.com.": ("com", "shop.com"),
        "x.y.city.kobe.jp": ("city.kobe.jp", "y.city.kobe.jp"),
        "localhost": ("localhost", "localhost"),
        "10.0.3.4:8080": ("[]", "10.0.3.4"),
        "[::1]:80": ("[]", "[::1]"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    found = hosts.select("host", *host_reputation.suffix_and_domain(hosts["host"], ["co.uk", "kobe.jp", "city.kobe.jp"])).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == want
