"""Shared job settings and the checkpoint directory used for intermediate results."""

import atexit
import shutil
import tempfile
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SocialHosts:
    """Lowercase hostnames accepted for each platform, with the primary domain first."""

    linkedin: tuple[str, ...] = ("linkedin.example", "www.linkedin.example")
    facebook: tuple[str, ...] = (
        "facebook.example",
        "www.facebook.example",
        "fb.example",
    )
    instagram: tuple[str, ...] = ("instagram.example", "www.instagram.example")


@dataclass(frozen=True)
class Settings:
    """Configuration for cleaning, matching and timestamping rows.

    Attributes:
        run_time: Logical run timestamp. Results never depend on the wall clock, so reruns are reproducible.
        min_name_score: Minimum similarity score, from 1 to 100, for two company names to match.
        name_digits_must_match: Require equal digits, so "Outlet 12" never matches "Outlet 98" regardless of similarity.
        min_quality: Minimum quality score for a record or company.
        uen_digits: Minimum and maximum number of digits between the year and the letter of a registration number.
        strip_thousands: Parse "1,200" as 1200 in headcounts and sizes, instead of stopping at the comma.
        social_hosts: Allowed hosts for profile links.
        approximate_names: Match records with the cheaper approximate name search, missing about 1% of similar pairs.
    """

    run_time: datetime = datetime(2025, 7, 1)
    min_name_score: int = 85
    name_digits_must_match: bool = False
    min_quality: float = 0.5
    uen_digits: tuple[int, int] = (6, 6)
    strip_thousands: bool = False
    social_hosts: SocialHosts = SocialHosts()
    approximate_names: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.min_name_score <= 100:
            raise ValueError(
                f"min_name_score must be from 1 to 100, not {self.min_name_score}"
            )
        if not 0 <= self.min_quality <= 1:
            raise ValueError(f"min_quality must be from 0 to 1, not {self.min_quality}")


DEFAULTS = Settings()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` write to the folder named in ``spark.checkpoint.dir``, and return that folder.

    Checkpoints have to outlive any executor, so only a local session may fall back on a temporary folder. That folder
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark only applies this setting automatically if it was set at application startup.
        if (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="firmweave-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def default_output_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for runs with no explicit output directory."""
    return f"{ensure_checkpoint_dir(spark)}/firmweave-{uuid4().hex}"
