"""Identity resolution jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.identity import clusters, erp, matching
from starloom.plans.cleansing import cleanse_customers
from starloom.plans.extracts import Extracts
from starloom.schemas import CUSTOMER_DELIVERIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS


def _read_all_customer_records(extracts: Extracts) -> DataFrame:
    return extracts.raw(CUSTOMERS).unionByName(
        extracts.raw(CUSTOMER_DELIVERIES), allowMissingColumns=True
    )


def erp_key_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a customer for each ERP record with a malformed or outdated customer number."""
    return erp.recover_unmatched_keys(Extracts(spark, data_dir).raw)


def customer_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose records conflict on gender, birthdate or country."""
    return erp.find_source_conflicts(Extracts(spark, data_dir).silver)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer id to a cluster of ids linked by reissued customer numbers."""
    return clusters.cluster_by_customer_number(
        _read_all_customer_records(Extracts(spark, data_dir))
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers and their surviving id, tolerating a typo in one name."""
    read_silver = Extracts(spark, data_dir).silver
    return clusters.cluster_by_name_and_birthdate(
        read_silver(CUSTOMERS), read_silver(DEMOGRAPHICS)
    )


def probabilistic_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate customer id pairs with their field comparisons and a match or review decision."""
    extracts = Extracts(spark, data_dir)
    customers = cleanse_customers(_read_all_customer_records(extracts))
    profiles = matching.build_customer_profiles(
        customers, extracts.silver(DEMOGRAPHICS), extracts.silver(LOCATIONS)
    )
    return matching.build_review_queue(
        matching.score_pairs(*matching.fit_model(profiles))
    )
