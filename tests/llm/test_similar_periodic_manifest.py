"""Similar sets, periodic runs, the manifest and personal data against plain Python, on rows made up for the tests."""

import random
import re
import time
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest, periodic, pii, similar_sets


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_of_similar_sets_match_all_pairs(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    # Many copies of one text with few or more changes: some are similar to each other only through others.
    texts = [edited(base, rng, rng.choice([0, 1, 1, 2, 3, 4])) for _ in range(150)]
    texts += [edited([f"s{k}_{i}" for i in range(rng.randrange(8, 40))], rng, rng.randrange(2)) for k in range(20) for _ in range(3)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "one  two", "a b c", *["same words here again"] * 4]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, texts[5], 0), (None, "all alone", 0)]
    sets = []
    for _, text, _ in rows:
        words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and root[a] != root[b]:
            root = [root[a] if r == root[b] else r for r in root]
    least = {}
    for r, (i, _, _) in zip(root, rows):
        least[r] = min((x for x in (least.get(r), i) if x is not None), default=None)
    expected = sorted(((i, len(s), least[r]) for (i, _, _), s, r in zip(rows, sets, root)), key=repr)
    df = spark.createDataFrame(rows, "doc_id long, text string, component long")
    assert sorted(map(tuple, similar_sets.similar_documents(df).collect()), key=repr) == expected
    assert similar_sets.similar_documents(df.limit(0)).count() == 0


def test_similar_sets_share_a_key():
    rng = random.Random(2)
    for n in [9, 10, 11, 14, 15, 40, 100, 500]:
        for _ in range(60):
            own = [rng.randrange(2**60) for _ in range(n)]
            most = similar_sets.most_differing(n, 90)
            lost = rng.randrange(most // 2 + 1)
            other = own[lost:] + [rng.randrange(2**60) for _ in range(rng.randrange(most - lost + 1))]
            a, b = (similar_sets.np.unique(similar_sets.np.array(s, "u8")) for s in (own, other))
            common = len(set(own) & set(other))
            if set(own) != set(other) and 100 * common >= 90 * (len(own) + len(other) - common):
                assert set(similar_sets.block_keys(a).tolist()) & set(similar_sets.block_keys(b).tolist())


def all_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            shorter = lambda p: all(words[k] == words[k + p] for k in range(i, i + length - p))
            if length >= max(24, 3 * q) and not any(map(shorter, range(1, q))):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_at_every_lag():
    rng, n_runs = random.Random(3), 0
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [b"%d" % rng.randrange(rng.choice([1, 2, 4, 60])) for _ in range(rng.randint(1, rng.choice([3, 9, 15, 40])))]
            words += (part * rng.choice([1, 1, 3, 5, 12]))[:200]
        found = periodic.runs_of(words)
        assert found == all_runs(words), words
        n_runs += len(found)
    assert n_runs > 100


def test_run_report_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b " * 12), (4, "x " + "a b c " * 8 + "a y"), (4, "no run"), (None, "z\t" * 24)]
    got = {(r[0], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]): r["collapsed_sha256"]
           for r in periodic.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kept = {(1, 0, None, None, None, None): "", (2, 0, None, None, None, None): "", (3, 1, 0, 24, 2, 12000): "a b",
            (4, 1, 1, 25, 3, 8333): "x a b c y", (4, 0, None, None, None, None): "no run", (None, 1, 0, 24, 1, 24000): "z"}
    assert got == {k: sha256(v.encode()).hexdigest() for k, v in kept.items()}
    long = [b"%d" % (i % 999) for i in range(500_000)]
    start = time.time()
    assert periodic.runs_of(long) == [(0, 500_000, 999)] and time.time() - start < 30


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("sizes", [(1,), (3, 1), (700, 8, 1, 65)])
def test_manifest_matches_a_plain_tree(spark, sizes):
    names = [None, "", "b", "é"]
    rows = [(n * 1000 + i, name, None if i % 7 == 0 else f"Täxt {i}", "x") for n, (name, size) in enumerate(zip(names, sizes)) for i in range(size)]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, name, text: digest(field(i) + field(name) + field(text))
    trees = [plain_tree([leaf(*r[:3]) for r in rows if r[1] == name]) for name in names[:len(sizes)]]
    top = plain_tree([t[-1][0] for t in trees])
    expected = {}
    for n, (name, tree) in enumerate(zip(names, trees)):
        for at, row in enumerate(r for r in rows if r[1] == name):
            beside, found = "", leaf(row[0], name, row[2] and row[2].replace("T", "t") if row[0] % 2 else row[2])
            for levels, i in ((tree, at), (top, n)):
                for level in levels[:-1]:
                    first = i - i % 8
                    before, after = "".join(level[first:i]), "".join(level[i + 1:first + 8])
                    beside, found, i = beside + before + after, digest(before + found + after), i // 8
            expected[row[0]] = (tree[0][at], tree[-1][0], top[-1][0], digest(beside), found, found == top[-1][0])
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, position string").repartition(7)
    changed = F.when(F.col("doc_id") % 2 == 1, F.translate("text", "T", "t")).otherwise(F.col("text"))
    checked = manifest.audit(df, {"text": changed}, fields=("doc_id", "lang", "text"))
    assert {r[0]: tuple(r)[1:] for r in checked.collect()} == expected
    assert manifest.audit(df.limit(0), {}, fields=("doc_id", "lang", "text")).count() == 0


def test_formats_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda text: re.sub("[^0-9]", "", text)
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice(["1", "4111 1111 1111 1111", "255", ".", ".", "@", "a", "+", "-", " ", "(", "300", "é"]) for _ in range(rng.randrange(14)))
        plain = [("email", *m.span()) for m in email.finditer(text)]
        plain += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        plain += [("card", *m.span()) for m in card.finditer(text) if 12 <= len(digits(m[0])) <= 19 and pii.passes_luhn(digits(m[0]))]
        plain += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m[0])) <= 15]
        assert sorted(pii.formatted(text)) == sorted(plain), text


def test_labels_introduce_keys(spark):
    # Made-up keys: behind a label they are secret, elsewhere they may be anything.
    keys = [digest(str(i))[:40] for i in range(9)]
    rows = [(i, f'Now token = "{k}" is set') for i, k in enumerate(keys[:6])] + [(7, 'token = "ab-1234-x"'), (8, f"commit {keys[7]} is fine"), (8, "nothing")]
    got = {(r["id"], tuple((s["kind"], s["start"]) for s in r["learned"])) for r in pii.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {*((i, (("secret", 13),)) for i in range(6)), (7, (("secret", 9),)), (8, ())}


@pytest.mark.parametrize("part", ["a", "-", "1", "a1", "a@", "+1 ("])
def test_long_runs_take_time_in_proportion(part):
    start = time.time()
    pii.mentions_of(part * (1_000_000 // len(part)))
    assert time.time() - start < 10
