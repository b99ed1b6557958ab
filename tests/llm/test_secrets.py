"""Secrets are found at the places that Python's expressions give. All credentials are made up for the tests."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from routecast.llm.secret_links import ENDPOINT, KINDS, LOGIN, VALUE, find_secrets, without_secrets

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)


def expected(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


PARTS = ["token", "=", ":", " ", '"', "Secret", "api_key", "abc", "0123456789abcdef" * 2, "AKIA", "ABCDEFGH12345678", "é", "🙂", "\n", "-", "x"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), min_size=20, max_size=60))
def test_base_spans_match_plain_expressions(make_docs, texts):
    rows = find_secrets(make_docs(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.base] == expected(texts[r.row.doc_id])
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))


def test_weak_parts_need_their_complement(make_docs):
    value = "Zx9" + "aB3dE5fG7h" * 4
    login, endpoint = "user: annabel", "https://db.example.com/x"
    far = " lorem" * 400
    docs = make_docs([
        (1, f"{login} password = hunter22 at {endpoint}"),
        (2, login),
        (3, endpoint),
        (4, f"{login} {value}"),
        (5, f"{login} {far} password = hunter22 {far} {endpoint}"),
        (6, value),
        (7, None),
        (8, ""),
    ])
    kinds = {r.row.doc_id: sorted(KINDS[s.kind] for s in r.spans) for r in find_secrets(docs).collect()}
    assert kinds == {
        1: ["assign", "endpoint", "login"], 2: [], 3: [], 4: ["login", "value"], 5: ["assign"], 6: [], 7: [], 8: [],
    }


def test_endpoint_is_linked_to_a_login_with_a_random_value(make_docs):
    """A made-up login whose secret is a bare random value, without any part that is telling by itself."""
    value = "Zx9" + "aB3dE5fG7h" * 4
    docs = make_docs([
        (1, f"https://db.example.com/x user: annabel {value}"),
        (2, f"{value} 10.0.0.1 login: annabel"),
        (3, f"{value} login: annabel {' lorem' * 100} 10.0.0.1"),
        (4, "login: annabel 10.0.0.1"),
    ])
    rows = find_secrets(docs).collect()
    assert {r.row.doc_id: [KINDS[s.kind] for s in r.spans] for r in rows} == {
        1: ["endpoint", "login", "value"], 2: ["value", "endpoint", "login"], 3: ["value", "login"], 4: [],
    }
    for r in rows:
        assert [tuple(s) for s in r.spans] == all_spans(r.text, 400)


def test_parts_are_linked_by_their_distance_wherever_they_stand(make_docs):
    access, value = "AKIA" + "ABCDEFGH12345678", "Zx9" + "aB3dE5fG7h" * 4
    docs, expected_kinds = [], {}
    for shift in range(0, 420, 60):
        for distance in (250, 400, 401):
            text = " " * shift + access + " " * (distance - len(access)) + value
            expected_kinds[len(docs)] = ["access", "value"] if distance <= 400 else ["access"]
            docs.append((len(docs), text))
        for distance in (190, 210):
            text = " " * shift + "login: annabel".ljust(distance) + "10.0.0.1".ljust(distance) + "token = abcdef123"
            expected_kinds[len(docs)] = ["login", "endpoint", "assign"] if distance <= 200 else ["assign"]
            docs.append((len(docs), text))
    got = {r.row.doc_id: [KINDS[s.kind] for s in r.spans] for r in find_secrets(make_docs(docs)).collect()}
    assert got == expected_kinds


def test_masked_texts_keep_everything_else(spark, make_docs):
    docs = make_docs([(1, "é token = abcdef123 end"), (2, "clean"), (3, None), (1, "é token = abcdef123 end")])
    got = sorted((r.doc_id, r.text) for r in without_secrets(docs).where("doc_id <> 3").collect())
    assert got == [(1, "é [SECRET] end"), (1, "é [SECRET] end"), (2, "clean")]
    assert without_secrets(docs).columns == docs.columns and without_secrets(make_docs([])).count() == 0
    clash = docs.withColumnRenamed("lang", "spans").withColumnRenamed("source", "base")
    assert without_secrets(clash).count() == 4


def all_spans(text, scope):
    """Every span by comparing each weak part with all others."""
    base = expected(text)
    weak = {kind: [(m.start(), kind, m.end()) for m in re.finditer(p, text, re.ASCII)] for kind, p in ((3, LOGIN), (4, VALUE), (5, ENDPOINT))}
    identifiers = [s for s, kind, _ in base if kind == 1] + [s for s, *_ in weak[3]]
    if not identifiers:
        weak[4] = []
    secrets = [s for s, kind, _ in base if kind != 1] + [s for s, *_ in weak[4]]
    near = lambda *places: max(places) - min(places) <= scope
    kept = [x for x in weak[3] if any(near(x[0], s) for s in secrets)]
    kept += [x for x in weak[4] if any(near(x[0], i) for i in identifiers)]
    kept += [x for x in weak[5] if any(near(x[0], i, s) for i in identifiers for s in secrets)]
    return sorted(base + kept)


def mask_all(text, spans):
    out, done = "", 0
    for start, _, end in spans:
        if start >= done:
            out += text[done:start] + "[SECRET]"
        done = max(done, end)
    return out + text[done:]


def test_long_logs_match_comparing_all_parts(make_docs):
    rng = random.Random(5)
    parts = [
        "user: annabel", "token = abcdef123", "https://db.example.com/x", "10.0.0.1", "AKIA" + "ABCDEFGH12345678",
        "Zx9" + "aB3dE5fG7h" * 4, "0123456789abcdef" * 2, "é🙂 lorem ipsum",
    ]
    texts = []
    for pieces, gap in ((40, 90), (300, 60), (600, 30)):
        texts.append("".join(rng.choice(parts) + "\n" + "é " * rng.randint(0, gap) for _ in range(pieces)))
    docs = make_docs(list(enumerate(texts)))
    for r in find_secrets(docs, scope_chars=60).collect():
        assert [tuple(s) for s in r.spans] == all_spans(r.text, 60)
    for r in without_secrets(docs, scope_chars=60).collect():
        assert r.text == mask_all(texts[r.doc_id], all_spans(texts[r.doc_id], 60))
