"""Text file reader with line numbers, used to load franchise sales files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.files import require_path
from shelfcast.sources.workspace import checkpointed


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files directly in ``input_dir`` as ``file_name``, ``line_no`` and ``line_text``.

    Line numbers start at 1. Large files are split into blocks that several tasks read. Each block's
    lines get consecutive IDs, which are then offset by the line counts of the file's earlier blocks.
    """
    lines_df = checkpointed(
        spark.read.text(
            require_path(spark, input_dir, "the folder of sales files")
        ).select(
            "_metadata.file_name",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line - F.col("last")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", line_no, "line_text"
    )
