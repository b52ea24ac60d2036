"""Customers behind identifiers, and tokens in place of them, on events made up here."""

import hashlib
import hmac
import random

from shoplytics.operators import identities
from shoplytics.plans.identities import pseudonymize_events_job
from shoplytics.sources.tables import read_table


def test_customers_are_the_chains_of_identifiers(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["", None, f"d{rng.randrange(60)}"]), rng.choice([None, "", "x", f" {rng.randrange(40)} "]),
             rng.choice([None, " ", f"{rng.randrange(40)}:@x.example "])) for _ in range(120)]
    rows += [("shared", str(100 + i), None) for i in range(50)] + [("alone", None, None), ("D", "007", None), ("E", "+7", "q@x.example")]
    found = identities.customer_identities(spark.createDataFrame(rows, "device_id string, user_id_db string, email_address string"))

    customer = {}
    for device, user, email in rows:
        ids = [f"device:{device}"] if device else []
        ids += [f"user:{int(user)}"] if user and user.strip().lstrip("+").isdigit() else []
        ids += [f"email:{email.strip()}"] if email and email.strip() else []
        group = set(ids).union(*(customer.get(i, ()) for i in ids))
        customer.update(dict.fromkeys(group, group))
    want = sorted((*i.split(":", 1), min(group)) for i, group in customer.items())
    assert sorted(tuple(r) for r in found.collect()) == want


def test_tokens_are_keyed_hashes(spark):
    texts = ["a", "A", "é ", "x" * 200, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for key in (b"k", b"k" * 64, b"long" * 40):
        got = [r[0] for r in df.select(identities.keyed_token("t", key)).collect()]
        assert got == [None if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_urls_lose_queries_and_user_names(spark):
    urls = {
        "https://me:pw@x@shop.example:8/a@b?q=1#f": "https://shop.example:8/a@b", "//u@h": "//h", "/path/u@h#x?y": "/path/u@h",
        "mailto:u@h": "mailto:u@h", "https://h?u@x": "https://h", "https://h/a\n?b\nc": "https://h/a\n", "": "", None: None,
    }
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(identities.without_personal_parts("u")).collect()] == list(urls.values())
