"""Extract company records from crawled business directory pages.

A *listing* is a closed HTML element whose class mentions a company, business, listing or directory. Pages are
tokenized into tags as in :mod:`~firmweave.plans.sites`, and window functions over each page's tags match start tags to
end tags at any nesting depth. Unclosed elements are not treated as listings, so malformed pages never fail the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    count_distinct,
    desc,
    inline,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from firmweave.operators.skew import skew_join, with_new_ids
from firmweave.plans.cleaning import clean_name, clean_phone
from firmweave.plans.crawl import URL_HOST
from firmweave.plans.sites import (
    LISTING_CLASS,
    MARKUP_AND_TEXT,
    TAG,
    attribute_values,
    decode_entities,
)
from firmweave.settings import default_output_dir
from firmweave.sources import schemas
from firmweave.sources.versions import get_table_path

# Matches a self-closing tag. A trailing slash in an unquoted attribute value does not close the tag.
SELF_CLOSING_TAG = r"""(?:\A<[^\s/>]++|["'\s])/>\z"""


def harvest_directory_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name_tag: str = "b",
    phone_tag: str = "span",
    last_record_id: int = 0,
) -> DataFrame:
    """Return one row per directory and company, with its latest phone, visit count and first and last seen times.

    If several directories share a host, the one with the lowest ``source_id`` is used. The rows are also written as
    ``company_records``, so the output folder can be used as input to the processing stage.

    Args:
        spark: The Spark session.
        data_dir: Input folder containing ``site_visits`` and ``data_sources``.
        output_dir: New folder to write the output to.
        name_tag: HTML tag containing the company name. The first occurrence in each listing is used.
        phone_tag: HTML tag containing the phone number. The first occurrence in each listing is used.
        last_record_id: New records are assigned IDs greater than this value.
    """
    output_dir = output_dir or default_output_dir(spark)
    visits = spark.read.schema(schemas.SITE_VISITS).parquet(
        get_table_path(spark, data_dir, "site_visits")
    )
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )

    directories = (
        sources.filter(col("source_type") == "directory")
        .groupBy(lower("host").alias("host"))
        .agg(F.min(struct("source_id", "source_name")).alias("source"))
        .filter(col("host") != "")
    )
    pages = visits.filter((col("status_code") == 200) & col("html").isNotNull())
    pages = skew_join(
        pages.withColumn("host", lower(regexp_extract("url", URL_HOST, 1))),
        directories,
        "host",
    )

    recency_key = when(
        col("phone").isNotNull(), struct("visited_at", "visit_id", "place")
    )
    listings = (
        extract_page_listings(
            pages.select("visit_id", "visited_at", "source.*", "html"),
            name_tag,
            phone_tag,
        )
        .withColumns(
            {
                "company_name": clean_name(col("name")),
                "phone": clean_phone(col("phone")),
            }
        )
        .groupBy(
            "source_id", "company_name", col("source_name").alias("source_of_data")
        )
        .agg(
            max_by("phone", recency_key).alias("contact_phone"),
            count_distinct("visit_id").alias("visits"),
            F.min("visited_at").alias("first_seen_at"),
            F.max("visited_at").alias("last_seen_at"),
        )
        .filter(col("company_name").isNotNull())
    )
    listings.write.parquet(f"{output_dir}/directory_listings.parquet")
    listings = spark.read.schema(listings.schema).parquet(
        f"{output_dir}/directory_listings.parquet"
    )

    records = with_new_ids(
        listings, "record_id", ["source_id", "company_name"], after=last_record_id
    ).select(
        "record_id",
        col("last_seen_at").alias("fetched_at"),
        "source_of_data",
        "company_name",
        "contact_phone",
    )
    empty_records = spark.createDataFrame([], schemas.COMPANY_RECORDS).limit(0)
    empty_records.unionByName(records, allowMissingColumns=True).write.parquet(
        f"{output_dir}/company_records.parquet"
    )
    return listings


def extract_page_listings(pages: DataFrame, name_tag: str, phone_tag: str) -> DataFrame:
    """Return one row per listing in each visit's ``html``, with its position (``place``), ``name`` and ``phone``.

    Name and phone hold the uncleaned element text, or null if the listing has no such element. An unclosed name or
    phone element extends to the end of the listing. The other columns of ``pages`` are passed through.
    """
    passthrough_cols = pages.drop("html").columns
    markup = col("markup")
    step = col("step")
    markups, texts = (
        regexp_extract_all("html", lit(MARKUP_AND_TEXT), group) for group in (1, 2)
    )
    depth_delta = (
        when(markup.startswith("</"), -1)
        .when(markup.rlike(SELF_CLOSING_TAG), 0)
        .otherwise(1)
    )
    tags = (
        pages.repartition("visit_id")
        .select(
            *passthrough_cols,
            posexplode(arrays_zip(markups.alias("markup"), texts.alias("text"))).alias(
                "place", "piece"
            ),
        )
        .select(*passthrough_cols, "place", "piece.*")
        .withColumn("element", lower(regexp_extract(markup, TAG, 1)))
        .withColumn("step", when(col("element") != "", depth_delta))
    )

    # Among tags with the same name and nesting level, a start tag is immediately followed by its matching end tag.
    depth = F.sum(step).over(Window.partitionBy("visit_id", "element").orderBy("place"))
    tags = tags.withColumn("level", when(step == 1, depth).when(step == -1, depth + 1))
    end_tag_pos = lead("place").over(
        Window.partitionBy("visit_id", "element", "level").orderBy("place")
    )
    tags = tags.withColumn(
        "end", when(step == 1, end_tag_pos).when(step == 0, col("place"))
    )

    lookahead_window = (
        Window.partitionBy("visit_id")
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for field, tag_name in {"name": name_tag, "phone": phone_tag}.items():
        element_span = when(
            (col("element") == tag_name.lower()) & (step >= 0), struct("place", "end")
        )
        tags = tags.withColumn(
            field, last(element_span, ignorenulls=True).over(lookahead_window)
        )

    def extract_fields(listing: Column) -> Column:
        fields = []
        for field in ("name", "phone"):
            start = listing[field]["place"]
            end = least(listing[field]["end"], listing["end"])
            text = array_join(
                transform(F.slice("texts", start + 1, end - start), decode_entities), ""
            )
            fields.append(when(start < listing["end"], text).alias(field))
        return struct(listing["place"].alias("place"), *fields)

    is_listing = col("end").isNotNull() & lower(
        attribute_values(array(markup), "class")[0]
    ).rlike(LISTING_CLASS)
    return (
        tags.groupBy(*passthrough_cols)
        .agg(
            sort_array(collect_list(struct("place", "text")))["text"].alias("texts"),
            collect_list(
                when(is_listing, struct("place", "end", "name", "phone"))
            ).alias("listings"),
        )
        .select(*passthrough_cols, inline(transform("listings", extract_fields)))
    )
