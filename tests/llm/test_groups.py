"""Near duplicates, line removal, benchmark overlaps, URL rules and mixing against brute force."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from heatlens.llm import decontaminate, line_dedup, mixing, simhash, url_rules


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= most:
                group[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_fingerprints(docs):
    for r in docs.select("text", simhash.fingerprint(F.col("text")).alias("f")).collect():
        assert r.f % (1 << 64) == plain_fingerprint(r.text)


@pytest.mark.parametrize("most", [0, 1, 3, 5])
def test_groups_equal_those_of_all_pairs(spark, most):
    rng = random.Random(most)
    prints = {0}
    for _ in range(8):  # chains of neighbours, and one dense group
        p = rng.getrandbits(64)
        for _ in range(20):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(p)
    prints |= {p ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    signed = {int(np.uint64(p).view(np.int64)): p for p in prints}
    table = spark.createDataFrame([(s, n) for n, s in enumerate(signed)] * 2, "fingerprint long, order long")
    got = {signed[r.fingerprint]: r.first for r in simhash.near_duplicate_groups(table, most).collect()}
    wanted, least = plain_groups(prints, most), {}
    for n, s in enumerate(signed):
        least.setdefault(wanted[signed[s]], n)
    assert got == {p: least[wanted[p]] for p in prints}


def test_one_row_of_each_group_stays(docs, rows):
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sum(r.doc_id == 4 for r in kept) == 1
    assert {100, 101, 102} & {r.doc_id for r in kept} == {100}
    assert kept[0].asDict().keys() == set(docs.columns)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_lines_on_many_sites_go_but_for_one(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    rows = [(i, f"{own[i]}\nAll rights reserved.\n{own[i]}", f"s{i % 6}") for i in range(12)]
    rows += [(20 + i, f"{own[0]}\nonly on two sites", f"s{i % 2}") for i in range(6)] + [(50, None, None), (51, "", "s1"), rows[5], (None, own[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = line_dedup.remove_widespread_lines(docs, min_sites=5).collect()
    assert len(got) == len(rows)
    texts = defaultdict(set)
    for r in got:
        texts[r.doc_id].add(r.text)
    assert texts[0] == {rows[0][1]}
    assert texts[5] == {f"{own[5]}\n{own[5]}"}
    assert texts[20] == {f"{own[0]}\nonly on two sites"}
    assert texts[50] == {None} and texts[51] == {""}
    assert line_dedup.remove_widespread_lines(docs.limit(0)).count() == 0


def test_template_longer_than_the_own_text_goes(spark):
    template = "\n".join(f"line {k} of the template that all sites share" for k in range(20))
    rows = [(i, f"{template}\nown text number {i} of this page, kept in any case", f"s{i}") for i in range(8)]
    rows += [(20, template, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i] == rows[i][1].split("\n")[-1] for i in range(1, 8))
    assert got[20] == template  # a whole copy


def test_repeated_rows_lose_lines_like_single_ones(spark):
    line = "This line stands on every site."
    rows = [(i, f"{line}\n{f'own words {i} ' * 6}", f"s{i}") for i in range(8)]
    rows += [rows[5]] * 7 + [(None, f"{line}\n{'no id here ' * 6}", "s1")] * 7
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = line_dedup.remove_widespread_lines(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_removed_lines) for r in got} == {(i, int(i != 0)) for i in [*range(8), None]}
    assert all(r.doc_id == 0 or line not in r.text for r in got)


def test_short_lines_go_beside_removed_ones(spark):
    menu = "Home\n\nLog in\nThis line stands on every site.\n \nShare"
    rows = [(i, f"Yes.\nown words {f'{i} of this page ' * 9}\n{menu}\nmore own words {i}\nHome\nend of {i}", f"s{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = {r.doc_id: r for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert got[0].text == rows[0][1]
    for i in range(1, 8):
        assert got[i].text == rows[i][1].replace(menu, "\n ") and got[i].n_removed_lines == 4


def test_site_counts_near_the_threshold_are_exact(spark):
    rows = [(n * 1000 + i, f"line on {n} sites", f"s{i}") for n in (195, 199, 200, 201, 230) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lines = line_dedup.document_lines(docs, "text", "doc_id", "source", 5)
    found = {r["first"]["id"] // 1000 for r in line_dedup.widespread_lines(lines, 200).collect()}
    assert found == {200, 201, 230}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(500)]
    item = {i: rng.choices(vocabulary, k=n) for i, n in enumerate((15, 30, 60, 13, 5))}
    rows, leaks = [], set()
    for i in range(40):
        text = rng.choices(vocabulary, k=rng.randint(5, 200))
        if i % 4 == 0:
            n = i // 4 % 5
            passage = list(item[n])
            for at in rng.sample(range(len(passage)), len(passage) * 2 // 13 if n < 4 else 0):
                passage[at] = "changed"
            text[3:3] = passage
            leaks.add((i, n))  # the item of five words only as an exact copy
        rows.append((i, " ".join(text).upper()))
    rows += [(90, None), (91, ""), rows[0], (None, " ".join(item[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame([(n, ", ".join(w)) for n, w in item.items()] + [(9, None)], "item_id long, text string")
    got = decontaminate.benchmark_overlaps(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in got if r.doc_id is not None) == sorted(leaks)
    assert [r.item_id for r in got if r.doc_id is None] == [1]
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, tests).collect()}
    assert kept == {r[0] for r in rows} - {d for d, _ in leaks} - {None}
    assert decontaminate.benchmark_overlaps(docs, tests.limit(0)).count() == 0


def test_short_items_are_found_wherever_allowed_words_are_replaced(spark):
    rows, items, leaks = [], [], set()
    for n in range(3, 14):
        item = [f"i{n}w{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        allowed = n - math.ceil(0.8 * n) if n >= 9 else 0
        for replaced in range(allowed + 2):
            for places in itertools.combinations(range(n), replaced):
                text = ["x" if k in places else w for k, w in enumerate(item)]
                leaks |= {len(rows)} if replaced <= allowed and n >= 5 else set()
                rows.append((len(rows), " ".join(["before", "it", *text, "after"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == leaks


def plain_rule(host, path, rules):
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("ranges", [1, 7])
def test_url_rules(spark, ranges):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block"), ("a.example.org", "/e", "allow"), ("example.org", "/e", "block")]
    rng = random.Random(1)
    hosts = ["example.org", "A.Example.org", "b.a.example.org", "myexample.org", "org", "x.com", "com", "x.net", "example.org:80", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/es/1', '/en/12', '/fr/', '/de/x', '/e'])}{rng.choice(['', '?a=/es/', '#x'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "http://hot.example.org/es/1"] + ["http://hot.example.org/es/1"] * 200
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_rules.match_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=ranges).collect()
    assert len(got) == len(urls)
    for r in got:
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        rest = rest.split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        assert (r.host, r.path) == (host.lower(), slash + path)
        assert (r.rule, r.verdict) == plain_rule(host.lower(), slash + path, rules)


def test_mix_meets_its_targets(spark, docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([3, 50, 200, 2000 if i % 50 == 0 else 90]), rng.choice(["a", "a", "a", "b", "c", "d", None]), 1) for i in range(2000)]
    rows += [(5000, None, "a", 0), (5001, "w", "tiny", 1), (5002, None, "empty", 0), rows[7]]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n long")
    mix = mixing.mix_sources(table).collect()
    assert len(mix) == len(rows)
    assert all(0 <= r.copies <= 2 for r in mix if r.size)
    again = mixing.mix_sources(table.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in mix) == sorted((r.doc_id, r.copies) for r in again)

    size, source = defaultdict(int), {r[0]: r[2] for r in rows}
    for r in mix:
        size[source[r.doc_id]] += r.size
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, total = {}, 1.5 * sum(size.values())
    while open_ := [s for s in size if s not in target]:  # share the rest until none is above its limit
        rest, by = total - sum(target.values()), sum(weight[s] for s in open_)
        over = {s: 2.0 * size[s] for s in open_ if rest * weight[s] / by >= 2 * size[s]}
        target |= over or {s: rest * weight[s] / by for s in open_}
    taken = defaultdict(int)
    for r in mix:
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.copies * r.size
    for s in size:
        assert abs(taken[s] - target[s]) <= 101 + 0.001 * target[s]
    assert mixing.take_mix(docs).where("copies > 0").count() > 0
    assert mixing.take_mix(docs.limit(0)).count() == 0
