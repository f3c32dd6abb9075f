"""Generic identifiers in place of host names and addresses.

An identifier is a keyed hash of the host, so every table gets the same one whatever the
others hold, and only who knows the key can derive one from a host or check a guess. The key is
part of the query, as are all its parameters: keep it, plans and event logs as private as
the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parsing import host_of

# Servers whose new names are sent to every task; a fleet of more has them worked out row by row.
LOOKUP_SERVERS = 500_000


def host_id(host: Column | str, key: str) -> Column:
    """Identifier of a host: ``host-`` and 32 hexadecimal digits; null for null."""
    # Hashing twice keeps longer hosts from being derived from the identifiers of shorter ones.
    inner = F.sha2(F.concat(F.lit(f"{key}:"), host), 256)
    return F.concat(F.lit("host-"), F.substring(F.sha2(F.concat(F.lit(f"{key};"), inner), 256), 1, 32))


def rename_host(server: str, key: str) -> Column:
    """A ``host:port`` key with its host replaced; the rest stays."""
    host = host_of(server)
    begins = F.instr(F.col(server), host)
    before = F.substr(F.col(server), F.lit(1), begins - 1)
    after = F.substr(F.col(server), begins + F.length(host))
    return F.concat(before, host_id(host, key), after)


def renamed_servers(instances: DataFrame, key: str) -> DataFrame:
    """Each distinct non-null ``instance`` with its new name, ``renamed``."""
    known = instances.select("instance").where(F.col("instance").isNotNull()).distinct()
    return known.select("instance", rename_host("instance", key).alias("renamed"))


def rename_samples(samples: DataFrame, servers: DataFrame, key: str, most: int = LOOKUP_SERVERS) -> DataFrame:
    """Samples with the host in ``instance`` replaced.

    A server has many samples and hashing costs more than reading one, so names are looked up
    in ``servers``, a stored table of :func:`renamed_servers` that has every server of the samples.
    """
    if servers.count() > most:
        return samples.withColumn("instance", rename_host("instance", key))
    found = samples.join(F.broadcast(servers), "instance", "left")
    return found.select(*[F.col("renamed").alias(c) if c == "instance" else F.col(c) for c in samples.columns])
