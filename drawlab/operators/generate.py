"""Ticket generation requests: sizing, seeded bulk generation and reports.

Generation is reproducible and independent of partitioning: every pick is a
pure function of (seed, request, ticket, position) and the position counts
of the request's game.  Requests are cut into chunks of at most
``CHUNK_TICKETS`` tickets and the chunks are spread before they are
expanded, so one huge request never lands in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlab.functions.parse import leading_integer
from drawlab.operators.compare import position_lookup
from drawlab.spec import GAMES

try:  # Python's own md5 takes half the time of OpenSSL's for short texts
    from _md5 import md5
except ImportError:
    from hashlib import md5

# Risk levels and the ticket counts they stand for, with their display labels.
RISK_TICKETS = {"baixo": 150, "medio": 500, "alto": 1000}
RISK_LABELS = {"baixo": "Baixo", "medio": "Médio", "alto": "Alto"}
DEFAULT_TICKETS = 10
DEFAULT_LABEL = "Médio"

CHUNK_TICKETS = 10_000


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Size each request: an exact risk level gives its fixed count and
    overrides njogos; otherwise njogos read like parseInt, default 10."""
    risk = F.col("nivel_risco")
    n = F.coalesce(leading_integer(F.col("njogos")), F.lit(DEFAULT_TICKETS))
    label = F.lit(DEFAULT_LABEL)
    for level in reversed(list(RISK_TICKETS)):
        n = F.when(risk == level, F.lit(RISK_TICKETS[level])).otherwise(n)
        label = F.when(risk == level, F.lit(RISK_LABELS[level])).otherwise(label)
    return requests.select("request_id", "game", n.cast("int").alias("n_tickets"), label.alias("label"))


def _cumulative_weights(lookup: dict, specs) -> dict[str, np.ndarray]:
    """Per game an (n, pool + 1) array: cw[p, x] = sum over y <= x of
    (count of y at position p + 1), cw[p, 0] = 0."""
    out = {}
    for spec in specs:
        freq = np.asarray(lookup[spec.key]["freq"], dtype=np.int64).reshape(spec.n, spec.pool + 1)
        weights = freq + 1
        weights[:, 0] = 0
        out[spec.key] = np.cumsum(weights, axis=1)
    return out


def _hashes(seed: int, requests: list[int], tickets: list[int], n: int) -> np.ndarray:
    """For each ticket (row) and position (column), the first 15 hex digits of
    md5('seed:request:ticket:position') as a number."""
    positions = [b"%d" % p for p in range(1, n + 1)]
    texts = [f"{seed}:{request}:{ticket}:".encode() for request, ticket in zip(requests, tickets)]
    digests = b"".join([md5(text + p).digest() for text in texts for p in positions])
    return (np.frombuffer(digests, ">u8")[::2] >> np.uint64(4)).astype(np.int64).reshape(-1, n)


def _picker(cw: dict[str, np.ndarray], sizes: dict[str, tuple[int, int]], seed: int):
    def run(batches):
        for batch in batches:
            for game in batch["game"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["game"], game))
                n, pool = sizes[game]
                hashes = _hashes(seed, own["request_id"].to_pylist(), own["ticket_index"].to_pylist(), n)
                prev = np.zeros(len(own), dtype=np.int64)
                picks = np.empty((len(own), n), dtype=np.int32)
                for p in range(n):
                    lo, hi = prev + 1, pool - (n - 1 - p)
                    row = cw[game][p]
                    base = row[lo - 1]
                    total = row[hi] - base
                    target = base + hashes[:, p] % total
                    prev = np.searchsorted(row, target, side="right")
                    picks[:, p] = prev
                ends = np.arange(len(own) + 1, dtype=np.int32) * n
                yield pa.RecordBatch.from_pydict({
                    "request_id": own["request_id"], "game": own["game"], "ticket_index": own["ticket_index"],
                    "numbers": pa.ListArray.from_arrays(ends, pa.array(picks.ravel())),
                })

    return run


def generate_tickets(requests: DataFrame, draws: DataFrame, seed: int = 0, specs=GAMES) -> DataFrame:
    """Seeded, frequency-weighted tickets for every request; see ``game_tickets``."""
    return game_tickets(requests, draws, seed, specs).drop("game")


def ticket_requests(requests: DataFrame, specs=GAMES) -> DataFrame:
    """The sized requests that ask for tickets of a known game."""
    return resolve_requests(requests).where((F.col("n_tickets") >= 1) & F.col("game").isin([s.key for s in specs]))


def game_tickets(requests: DataFrame, draws: DataFrame, seed: int = 0, specs=GAMES) -> DataFrame:
    """Seeded, frequency-weighted tickets for every request, with their game.

    For position p the candidates run from the previous pick + 1 to
    pool - (n - p), weighted by (count of the value at p) + 1; the pick is
    the first candidate whose running weight exceeds h mod total weight,
    with h the first 15 hex digits of md5('seed:request:ticket:p').  The
    weighted picks are a vectorised binary search per position over Arrow
    batches.
    """
    spark = requests.sparkSession
    lookup = position_lookup(draws, specs)
    cw = _cumulative_weights(lookup, specs)
    sizes = {s.key: (s.n, s.pool) for s in specs}
    chunks = ticket_requests(requests, specs).select(
        "request_id",
        "game",
        "n_tickets",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tickets") - 1) / CHUNK_TICKETS).cast("int"))).alias("chunk"),
    )
    chunks = chunks.repartition(max(spark.sparkContext.defaultParallelism, 1))
    first = F.col("chunk") * CHUNK_TICKETS + 1
    last = F.least(F.col("n_tickets"), (F.col("chunk") + 1) * CHUNK_TICKETS)
    tickets = chunks.select("request_id", "game", F.explode(F.sequence(first, last)).alias("ticket_index"))
    return tickets.mapInArrow(
        _picker(cw, sizes, seed), "request_id bigint, game string, ticket_index int, numbers array<int>"
    )


def generation_report(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per request: nivel as given, quantidade generated and apostas ordered
    by ticket index, each as (id, numbolas, ' - ' joined dezenas)."""
    per_request = tickets.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("quantidade"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("ticket_index").alias("id"),
                    F.size("numbers").cast("int").alias("numbolas"),
                    F.array_join(F.transform("numbers", lambda x: x.cast("string")), " - ").alias("dezenas"),
                )
            )
        ).alias("apostas"),
    )
    empty = F.array().cast("array<struct<id:int,numbolas:int,dezenas:string>>")
    # The tickets come from a small table of requests, so Spark takes them for few and
    # would broadcast them all through the driver.
    return requests.select("request_id", "game", F.col("nivel_risco").alias("nivel")).join(
        per_request.hint("merge"), "request_id", "left"
    ).select(
        "request_id",
        "game",
        "nivel",
        F.coalesce(F.col("quantidade"), F.lit(0)).cast("bigint").alias("quantidade"),
        F.coalesce(F.col("apostas"), empty).alias("apostas"),
    )


# Reference SQL (DuckDB) for resolve_requests.
RESOLVE_REQUESTS_SQL = """
SELECT request_id, game,
  CAST(CASE nivel_risco WHEN 'baixo' THEN 150 WHEN 'medio' THEN 500 WHEN 'alto' THEN 1000
       ELSE coalesce(TRY_CAST(nullif(regexp_extract(njogos, '^\\s*([+-]?[0-9]+)', 1), '') AS INTEGER), 10) END
       AS INTEGER) AS n_tickets,
  CASE nivel_risco WHEN 'baixo' THEN 'Baixo' WHEN 'medio' THEN 'Médio' WHEN 'alto' THEN 'Alto' ELSE 'Médio' END AS label
FROM bet_requests
"""
