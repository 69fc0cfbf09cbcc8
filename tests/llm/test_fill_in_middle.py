"""Fill-in-the-middle examples against a plain version of the rule."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from statefold.llm.fill_in_middle import fill_in_middle, restored


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (one, two))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if four % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_row(spark):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice(["a", "Zz", "{", "@", "`", "[", " ", "\n", "é", "字", "🙂", "\x00", "<", "word"]) for _ in range(n))
    rows = [(i, some(rng.randint(0, 30)), "k") for i in range(600)]
    rows += [(600, None, "k"), (None, "no id at all", "k"), (601, "has <S> inside", "k"), (602, some(500_000), "k"), (3, rows[3][1], "k"), (3, "other", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(df)
    assert Counter(map(tuple, made.collect())) == Counter(plainly(i, t) for i, t, _ in rows)
    back = made.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert Counter(map(tuple, back)) == Counter((i, t or "") for i, t, _ in rows)
    assert fill_in_middle(df.limit(0)).count() == 0


def test_shares_and_markers_are_settings(spark):
    df = spark.createDataFrame([(i, "one two three") for i in range(50)], "doc_id long, text string")
    forms = lambda **settings: {r.form for r in fill_in_middle(df, **settings).collect()}
    assert forms(plain_percent=100) == {"plain"}
    assert forms(plain_percent=0, suffix_first_percent=100) == {"spm"}
    row = fill_in_middle(df, plain_percent=0, suffix_first_percent=0, markers=("(", ")", "|")).first()
    assert row.output[0] == "(" and restored(F.col("output"), F.col("form"), ("(", ")", "|")) is not None
