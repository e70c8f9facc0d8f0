"""Extract the main text of crawled pages. Each page is processed within its input partition, so there is no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from dialweave.llm.common.batches import apply_text_udf
from dialweave.llm.extraction.lines import parse
from dialweave.llm.extraction.regions import select_content_lines

# Standard deviation of the Gaussian smoothing kernel, in lines.
SIGMA = 1.0


def extract_main_text(
    pages_df: DataFrame, sigma: float = SIGMA, *, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    A page that is null, empty or has no article produces an empty string. Malformed HTML is parsed on a best-effort
    basis. Duplicate rows are preserved, and empty input returns no rows. Each page is parsed whole, so it must fit in
    a task's memory many times over.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in html_batch.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        "text", apply_text_udf(pages_df, html_column, extract_batch, "string")
    )


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Return the article text of a single page."""
    return "\n\n".join(line.text for line in select_content_lines(*parse(html), sigma))
