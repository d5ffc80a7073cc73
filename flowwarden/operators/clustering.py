"""Density clustering of alert embeddings.

* :func:`density_clusters` -- exact DBSCAN of whole tables on a grid whose cells are so
  small that all points of one cell are neighbours. Clusters are connected cells, so no
  list of point pairs is written. The number of cells around a cell grows quickly with the
  dimensions; it is meant for up to about five.
* :func:`hierarchical_density_clusters` -- HDBSCAN (excess-of-mass selection) run per
  bounded batch in an Arrow-batched pandas function; batches larger than the limit are
  split in time order, and cluster ids are made unique across batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwarden.operators.components import connected_components
from flowwarden.operators.ordered import running_totals
from flowwarden.session import checkpoint


def _distance2(a: Column, b: Column, dims: int) -> Column:
    """Squared distance of two points."""
    return sum(((a[i] - b[i]) * (a[i] - b[i]) for i in range(dims)), F.lit(0.0))


def _gap2(low: Column, high: Column, low2: Column, high2: Column, dims: int) -> Column:
    """Squared distance between two boxes, each given by its corners; a point is a box with equal corners."""
    gaps = [F.greatest(low2[i] - high[i], low[i] - high2[i], F.lit(0.0)) for i in range(dims)]
    return sum((g * g for g in gaps), F.lit(0.0))


def _linked_cells(core: DataFrame, near: DataFrame, eps: float, dims: int) -> DataFrame:
    """(label, root): each core cell with the smallest core id that it is connected to.

    ``core`` holds core points (id, label, cell, group, e), ``label`` being the smallest core id of
    the cell. Two cells touch if any two of their core points lie within ``eps``. Most cells are
    connected by their labels' points alone, which takes no other point. For cells still apart after
    that, the point of one cell closest to the other cell's box looks for a partner, and only what is
    then left is compared point by point. Points too far from the other cell's box never take part.
    """
    sides = [F.array(*[f(F.col("e")[i]) for i in range(dims)]).alias(n) for n, f in (("low", F.min), ("high", F.max))]
    own = F.array(*[F.max(F.when(F.col("id") == F.col("label"), F.col("e")[i])) for i in range(dims)]).alias("point")
    boxes = checkpoint(core.groupBy("group", "cell", "label").agg(*sides, own))
    box_a, box_b = (boxes.select("group", F.col("cell").alias(cell), *[F.col(c).alias(f"{c}_{n}") for c in ("label", "low", "high", "point")])
                    for n, cell in (("a", "cell"), ("b", "cell2")))
    pairs = near.filter("cell < cell2").join(box_a, ["group", "cell"]).join(box_b, ["group", "cell2"]).filter(
        _gap2(F.col("low_a"), F.col("high_a"), F.col("low_b"), F.col("high_b"), dims) <= eps * eps)
    pairs = checkpoint(pairs.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"), (
        _distance2(F.col("point_a"), F.col("point_b"), dims) <= eps * eps).alias("linked")))
    roots = checkpoint(connected_components(pairs.filter("linked")))

    points, corners = core.select("label", "e"), boxes.select(F.col("label").alias("b"), "low", "high")
    for closest_only in (True, False):
        root_a, root_b = (roots.select(F.col("node").alias(n), F.col("root").alias(f"root_{n}")) for n in "ab")
        apart = pairs.join(root_a, "a", "left").join(root_b, "b", "left").filter(
            F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
        gap = _gap2(F.col("e"), F.col("e"), F.col("low"), F.col("high"), dims)
        left = apart.join(corners, "b").join(points.withColumnRenamed("label", "a"), "a").select("a", "b", "e", gap.alias("gap")).filter(
            F.col("gap") <= eps * eps)
        if closest_only:
            # Grouping by one struct makes Spark shuffle partial results, so a crowded cell can be split.
            left = left.groupBy(F.struct("a", "b").alias("pair")).agg(F.min_by("e", "gap").alias("e")).select("pair.*", "e")
        right = points.select(F.col("label").alias("b"), F.col("e").alias("e2"))
        found = checkpoint(left.join(right, "b").filter(_distance2(F.col("e"), F.col("e2"), dims) <= eps * eps)
                           .select("a", "b").distinct())
        if not found.isEmpty():
            roots = checkpoint(connected_components(found.union(roots)))
    return core.select("label").distinct().join(roots.withColumnRenamed("node", "label"), "label", "left").select(
        "label", F.coalesce("root", "label").alias("root"))


def density_clusters(points: DataFrame, id_col: str = "alert_id", emb_col: str = "embedding", eps: float = 1.5,
                     min_points: int = 2, group_cols: list[str] | None = None) -> DataFrame:
    """(id, cluster_id, is_core): DBSCAN with ids ordered by group and each cluster's smallest core id.

    Points of different groups never meet. Ids must be unique; an empty table gives no rows.
    """
    group = F.struct(*(group_cols or [])) if group_cols else F.lit(0)
    base = checkpoint(points.select(F.col(id_col).alias("id"), group.alias("group"), F.col(emb_col).alias("e")))
    dims = base.agg(F.max(F.size("e"))).first()[0] or 1
    side, reach = eps / math.sqrt(dims), math.ceil(math.sqrt(dims))
    base = base.withColumn("e", F.concat("e", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("e")))).withColumn(
        "cell", F.transform("e", lambda v: F.floor(v / side)))
    cells = checkpoint(base.groupBy("group", "cell").agg(F.count(F.lit(1)).alias("n")))
    around = cells
    for i in range(dims):
        here = F.col("cell")[i]
        around = around.withColumn(f"c{i}", F.explode(F.sequence(here - reach, here + reach)))
    around = around.select("group", "cell", F.array(*[f"c{i}" for i in range(dims)]).alias("cell2"))
    near = checkpoint(around.join(cells.select("group", F.col("cell").alias("cell2")), ["group", "cell2"]))

    # All points of a cell lie within eps of each other, so only thinly filled cells need counting.
    others = base.select("group", F.col("cell").alias("cell2"), F.col("e").alias("e2"), F.col("id").alias("id2"))
    close = _distance2(F.col("e"), F.col("e2"), dims) <= eps * eps
    thin = base.join(cells.filter(F.col("n") < min_points), ["group", "cell"])
    counted = thin.join(near, ["group", "cell"]).join(others, ["group", "cell2"]).filter(
        close | (F.col("cell") == F.col("cell2"))).groupBy("id").agg(F.count(F.lit(1)).alias("around"))
    marked = base.join(counted, "id", "left").withColumn(
        "is_core", F.coalesce(F.col("around") >= min_points, F.lit(True))).drop("around")
    marked = checkpoint(marked)

    labels = marked.filter("is_core").groupBy("group", "cell").agg(F.min("id").alias("label"))
    core = checkpoint(marked.filter("is_core").join(labels, ["group", "cell"]))
    roots = _linked_cells(core, near, eps, dims)
    found = labels.join(roots, "label").select("group", "cell", F.struct("group", "root").alias("cluster"))
    found = checkpoint(found)
    numbered = running_totals(found.select(F.lit(0).alias("all"), "cluster", F.lit(1).cast("long").alias("one"))
                              .distinct(), ["all"], "cluster", ["one"]).select(
        "cluster", (F.col("one_cum") - 1).cast("int").alias("cluster_id"))
    clusters = checkpoint(found.join(numbered, "cluster").select("group", "cell", "cluster_id"))
    inner = marked.filter("is_core").join(clusters, ["group", "cell"]).select("id", "cluster_id", "is_core")
    core_points = core.select("group", F.col("cell").alias("cell2"), F.col("e").alias("e2")).join(
        clusters.withColumnRenamed("cell", "cell2"), ["group", "cell2"])
    outer = marked.filter("not is_core")
    border = outer.join(near, ["group", "cell"]).join(core_points, ["group", "cell2"]).filter(
        close | (F.col("cell") == F.col("cell2"))).groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))
    outer = outer.select("id", "is_core").join(border, "id", "left").select(
        "id", F.coalesce("cluster_id", F.lit(-1)).alias("cluster_id"), "is_core")
    return inner.union(outer).withColumnRenamed("id", id_col)


def _hdbscan(x: np.ndarray, min_cluster_size: int = 5, min_samples: int | None = None) -> np.ndarray:
    """HDBSCAN labels (-1 noise) for one batch, excess-of-mass cluster selection."""
    n = len(x)
    if n < min_cluster_size:
        return np.full(n, -1)
    k = min(min_samples or min_cluster_size, n)
    # Distances are found anew for each row, as a table of all pairs would fill the memory.
    columns = np.ascontiguousarray(x.T)
    distances = lambda i: np.sqrt(((columns - columns[:, i:i + 1]) ** 2).sum(axis=0))
    core = np.array([np.partition(distances(i), k - 1)[k - 1] for i in range(n)])
    # Prim's minimum spanning tree on mutual reachability.
    in_tree = np.zeros(n, dtype=bool)
    best = np.full(n, np.inf)
    parent = np.full(n, -1)
    cur = 0
    edges = []
    for _ in range(n - 1):
        in_tree[cur] = True
        reach = np.maximum(distances(cur), np.maximum(core[cur], core))
        upd = ~in_tree & (reach < best)
        best[upd] = reach[upd]
        parent[upd] = cur
        cand = np.where(in_tree, np.inf, best)
        nxt = int(np.argmin(cand))
        edges.append((parent[nxt], nxt, best[nxt]))
        cur = nxt
    edges.sort(key=lambda e: e[2])
    # Single-linkage hierarchy via union-find; node ids >= n are merges.
    uf = list(range(2 * n))
    size = [1] * n + [0] * n

    def find(a):
        while uf[a] != a:
            uf[a] = uf[uf[a]]
            a = uf[a]
        return a

    children = {}
    height = {}
    nxt_id = n
    for a, b, w in edges:
        ra, rb = find(a), find(b)
        children[nxt_id] = (ra, rb)
        height[nxt_id] = w
        size[nxt_id] = size[ra] + size[rb]
        uf[ra] = uf[rb] = nxt_id
        nxt_id += 1
    root = nxt_id - 1

    def leaves(node):
        stack, out = [node], []
        while stack:
            v = stack.pop()
            if v < n:
                out.append(v)
            else:
                stack.extend(children[v])
        return out

    # Condensed tree: clusters with birth lambda, point fall-out lambdas and children.
    clusters = {root: {"birth": 0.0, "points": [], "children": []}}
    stack = [(root, root)]
    while stack:
        node, cl = stack.pop()
        if node < n:
            continue
        lam = 1.0 / height[node] if height[node] > 0 else np.inf
        a, b = children[node]
        big = [c for c in (a, b) if size[c] >= min_cluster_size]
        if len(big) == 2:
            for c in (a, b):
                clusters[c] = {"birth": lam, "points": [], "children": []}
                clusters[cl]["children"].append(c)
                stack.append((c, c))
        else:
            for c in (a, b):
                if size[c] >= min_cluster_size:
                    stack.append((c, cl))
                else:
                    clusters[cl]["points"] += [(p, lam) for p in leaves(c)]

    def stability(c):
        info = clusters[c]
        s = sum(min(l, 1e12) - info["birth"] for _, l in info["points"])
        for ch in info["children"]:
            s += size[ch] * (min(clusters[ch]["birth"], 1e12) - info["birth"])
        return s

    selected = {}

    def choose(c):
        own = stability(c)
        if not clusters[c]["children"]:
            selected[c] = True
            return own
        sub = sum(choose(ch) for ch in clusters[c]["children"])
        if c != root and own >= sub:
            for ch in clusters[c]["children"]:
                _unselect(ch)
            selected[c] = True
            return own
        selected[c] = False
        return sub

    def _unselect(c):
        selected[c] = False
        for ch in clusters[c]["children"]:
            _unselect(ch)

    choose(root)
    if not clusters[root]["children"]:
        selected[root] = False
    labels = np.full(n, -1)
    chosen = sorted(c for c, s in selected.items() if s)
    for i, c in enumerate(chosen):
        stack = [c]
        while stack:
            v = stack.pop()
            for p, _ in clusters[v]["points"]:
                labels[p] = i
            stack.extend(clusters[v]["children"])
    return labels


def hierarchical_density_clusters(points: DataFrame, batch_cols: list[str], id_col: str = "alert_id",
                                  emb_col: str = "embedding", order_col: str = "timestamp",
                                  min_cluster_size: int = 5, max_batch_rows: int = 5000) -> DataFrame:
    """(batch..., id, cluster_id): HDBSCAN per batch of at most ``max_batch_rows`` rows."""
    w = Window.partitionBy(*batch_cols).orderBy(order_col, id_col)
    sized = points.withColumn("__part", F.floor((F.row_number().over(w) - 1) / max_batch_rows).cast("long"))
    schema = T.StructType([*[points.schema[c] for c in batch_cols], T.StructField("__part", T.LongType()),
                           T.StructField(id_col, T.StringType()), T.StructField("local", T.IntegerType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf[emb_col].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 1))
        labels = _hdbscan(x, min_cluster_size)
        out = pdf[[*batch_cols, "__part", id_col]].copy()
        out["local"] = labels.astype(int)
        return out

    local = sized.select(*batch_cols, "__part", id_col, emb_col).groupBy(*batch_cols, "__part").applyInPandas(
        run, schema)
    ids = local.filter(F.col("local") >= 0).select(*batch_cols, "__part", "local").distinct()
    ids = ids.withColumn("__k", F.struct(*[F.col(c) for c in batch_cols], "__part", "local")).withColumn(
        "one", F.lit(1).cast("long")).withColumn("g", F.lit(0))
    ranked = running_totals(ids, ["g"], "__k", ["one"]).select(*batch_cols, "__part", "local",
                                                               (F.col("one_cum") - 1).cast("int").alias("gid"))
    out = local.join(ranked, on=[*batch_cols, "__part", "local"], how="left")
    return out.select(*batch_cols, id_col, F.coalesce("gid", F.lit(-1)).cast("int").alias("cluster_id"))
