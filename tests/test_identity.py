"""Identity clusters against a plain union-find over the same links."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.operators import identity
from aerolake.plans import registry as plans


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_chain_and_blanks(spark):
    # Made-up links: a chain across kinds, a blank registration and a non-ICAO address.
    rows = [("abc001", "N1"), ("abc002", "n1 "), ("abc002", "N2"), ("abc009", ""), ("~abc003", "N3"), ("abc004", "N4")]
    edges = identity.edges_from(spark.createDataFrame(rows, "icao string, r string"), F.col("icao"), F.col("r"))
    got = {(r.kind, r.value): (r.cluster, r.size)
           for r in identity.clusters_with_size(identity.connected_components(edges)).collect()}
    assert got == {("icao", "ABC001"): ("icao:ABC001", 4), ("icao", "ABC002"): ("icao:ABC001", 4),
                   ("reg", "N1"): ("icao:ABC001", 4), ("reg", "N2"): ("icao:ABC001", 4),
                   ("icao", "ABC004"): ("icao:ABC004", 2), ("reg", "N4"): ("icao:ABC004", 2)}


def test_clusters_match_union_find(spark, small):
    links = plans.airframe_identity_links(spark, small).collect()
    obs = spark.read.parquet(f"{small}/observations.parquet").select("icao", "r").distinct()
    edges = identity.edges_from(obs, F.col("icao"), F.col("r")).collect()
    flat = plans.flatten_registry(spark, small)
    edges += identity.edges_from(flat, F.col("transponder_code_hex"), F.col("registration_number")).collect()
    want = union_find([(e.a, e.b) for e in edges])
    got = {f"{r.kind}:{r.value}": (r.cluster, r.size) for r in links}
    # Submission links can only merge clusters further; every observation and registry node is present.
    assert set(want) <= set(got)
    for n, (cluster, size) in want.items():
        assert got[n][0] <= cluster and got[n][1] >= size
