"""Wide movie-by-user rating files: a line per movie, a column per user, blank where unrated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.quantiles import global_rank

CORNER = "movie_id"


def write_wide_matrix(cells: DataFrame, value: str, folder: str, width: int = 1000) -> None:
    """Write (user_id, movie_id, ``value``) as comma-separated files of up to ``width`` users each.

    Every file begins with a line of user ids and holds the movies that its
    users rated. Nulls are left blank.
    """
    users = global_rank(cells.select("user_id").distinct(), [F.col("user_id")], "n").select(
        "user_id", F.expr(f"(n - 1) div {width}").alias("block"), ((F.col("n") - 1) % width).cast("int").alias("place"))
    header = (users.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "user_id"))).alias("u"))
              .select("block", F.lit(None).cast("long").alias("movie_id"), F.size("u").alias("users"),
                      F.concat_ws(",", F.lit(CORNER), F.col("u.user_id").cast("array<string>")).alias("line")))
    rated = (cells.where(F.col(value).isNotNull()).join(users, "user_id").groupBy("block", "movie_id")
             .agg(F.sort_array(F.collect_list(F.struct("place", F.col(value).cast("string").alias("x")))).alias("c")))
    # a cell is preceded by one comma for each column since the last filled one
    filled = F.transform("c", lambda cell, i: F.concat(
        F.repeat(F.lit(","), cell["place"] - F.when(i > 0, F.get("c", i - 1)["place"]).otherwise(-1)), cell["x"]))
    lines = rated.join(header.select("block", "users"), "block").select("block", "movie_id", F.concat(
        F.col("movie_id").cast("string"), F.array_join(filled, ""),
        F.repeat(F.lit(","), F.col("users") - 1 - F.element_at("c", -1)["place"])).alias("line"))
    (header.select("block", "movie_id", "line").unionByName(lines)
     .repartition("block").sortWithinPartitions("block", "movie_id")
     .select("block", "line").write.partitionBy("block").text(folder))


def read_wide_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, movie_id, value) for every filled cell of the files under ``folder``.

    Lines, columns and files may come in any order; a file's users are named
    by its line that begins with ``movie_id``.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(folder)
             .select(F.col("_metadata.file_path").alias("file"), F.split("value", ",").alias("cells")))
    first = F.trim(F.get("cells", F.lit(0)))
    cells = lines.select("file", first.alias("first"), F.posexplode("cells").alias("place", "x")).where(
        "place > 0 and trim(x) != ''")
    users = cells.where(F.col("first") == CORNER).select("file", "place", F.trim("x").cast("long").alias("user_id"))
    rated = cells.where(F.col("first") != CORNER)
    return rated.join(users, ["file", "place"]).select(
        "user_id", F.col("first").cast("long").alias("movie_id"), F.trim("x").cast("double").alias("value"))
