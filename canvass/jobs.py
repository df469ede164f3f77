"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables stored
under ``data_dir`` and returns the report as a lazy DataFrame.

``data_dir`` holds one Parquet dataset per table (``responses.parquet``,
``upload_lines.parquet``, ``codebook.parquet``).
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.plans import (
    associations,
    baskets,
    crosstabs,
    experience,
    job_points,
    models,
    pay,
    pay_ranges as usual_pay,
    pay_ranking,
    profiles,
    recommendations,
    release,
    reports,
    segments,
    tables_jobs,
    waves,
)
from canvass import session
from canvass.operators import history
from canvass.sources import csv_files, tables
from canvass.sources.schema import ANSWER_COLUMNS, ANSWERS_SCHEMA, EXPORT_SCHEMA

Job = Callable[[SparkSession, str], DataFrame]


def output_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps the tables it writes for the input in ``data_dir``:
    under the shared work folder, one sub-folder per input."""
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return session.work_path(spark, job, digest)


def over_responses(report: Callable[[DataFrame], DataFrame]) -> Job:
    """Turn a report over the response table into a job over a data folder."""

    @functools.wraps(report)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(tables.responses(spark, data_dir))

    return job


# Standard reports.
total_responses = over_responses(reports.total_responses)
top_countries = over_responses(reports.top_countries)
full_time_rate = over_responses(reports.full_time_rate)
javascript_rate = over_responses(reports.javascript_rate)
account_rate = over_responses(reports.account_rate)
top_role_by_country = over_responses(reports.top_role_by_country)
database_usage = over_responses(reports.database_usage)
admired_vs_desired = over_responses(reports.admired_vs_desired)
salary_by_country = over_responses(reports.salary_by_country)
salary_by_country_text_order = over_responses(reports.salary_by_country_text_order)
top_paying_countries = over_responses(reports.top_paying_countries)
ai_tools_by_segment = over_responses(reports.ai_tools_by_segment)
role_by_employment = over_responses(reports.role_by_employment)
top_tech_stacks = over_responses(reports.top_tech_stacks)
tech_stacks_by_country = over_responses(reports.tech_stacks_by_country)
professional_education = over_responses(reports.professional_education)
learning_by_age = over_responses(reports.learning_by_age)
learning_methods = over_responses(reports.learning_methods)
online_resources_top10 = over_responses(reports.online_resources_top10)
years_coding = over_responses(reports.years_coding)
years_coding_pro = over_responses(reports.years_coding_pro)
over_15_years_rate = over_responses(reports.over_15_years_rate)
learner_languages = over_responses(reports.learner_languages)
learner_languages_top5 = over_responses(reports.learner_languages_top5)
professional_ides = over_responses(reports.professional_ides)
os_personal_vs_work = over_responses(reports.os_personal_vs_work)
language_have_vs_want = over_responses(reports.language_have_vs_want)
organization_size = over_responses(reports.organization_size)
employment_by_country = over_responses(reports.employment_by_country)
employment_labels_by_country = over_responses(reports.employment_labels_by_country)
javascript_rate_by_country = over_responses(reports.javascript_rate_by_country)

# Data quality, token tables and time profiles.
choice_counts_all_columns = over_responses(profiles.choice_counts_all_columns)
matrix_have_want_admired = over_responses(profiles.matrix_have_want_admired)
admired_retention_by_family = over_responses(profiles.admired_retention_by_family)
missingness_profile = over_responses(profiles.missingness_profile)
breakoff_points = over_responses(profiles.breakoff_points)
token_hygiene_report = over_responses(profiles.token_hygiene_report)
label_case_variants = over_responses(profiles.label_case_variants)
selection_count_distribution = over_responses(profiles.selection_count_distribution)
daily_submissions = over_responses(profiles.daily_submissions)
late_arrivals = over_responses(profiles.late_arrivals)
answer_drift_by_week = over_responses(profiles.answer_drift_by_week)
resubmitted_ids = over_responses(profiles.resubmitted_ids)
survey_ease_by_length = over_responses(profiles.survey_ease_by_length)

# Pay and experience.
pay_by_country_usd = over_responses(pay.pay_by_country_usd)
pay_by_years_pro = over_responses(pay.pay_by_years_pro)
pay_by_org_size = over_responses(pay.pay_by_org_size)
pay_by_ed_level = over_responses(pay.pay_by_ed_level)
pay_by_industry = over_responses(pay.pay_by_industry)
currency_pay_summary = over_responses(pay.currency_pay_summary)
pay_quantiles_approx = over_responses(pay.pay_quantiles_approx)
experience_by_role = over_responses(pay.experience_by_role)
jobsat_by_remote_work = over_responses(pay.jobsat_by_remote_work)
jobsat_by_org_size = over_responses(pay.jobsat_by_org_size)
jobsat_by_years_pro = over_responses(pay.jobsat_by_years_pro)
country_profile = over_responses(pay.country_profile)

# Segments.
ai_adoption_by_age = over_responses(segments.ai_adoption_by_age)
ai_adoption_by_role = over_responses(segments.ai_adoption_by_role)
ai_sentiment_by_role = over_responses(segments.ai_sentiment_by_role)
remote_work_by_org_size = over_responses(segments.remote_work_by_org_size)
ai_threat_by_experience = over_responses(segments.ai_threat_by_experience)
purchase_influence_by_org_size = over_responses(segments.purchase_influence_by_org_size)
so_visit_by_age = over_responses(segments.so_visit_by_age)
tech_doc_by_role = over_responses(segments.tech_doc_by_role)
segment_language_gap = over_responses(segments.segment_language_gap)
top_languages_by_country = over_responses(segments.top_languages_by_country)
respondents_per_language_approx = over_responses(segments.respondents_per_language_approx)

# Technologies used together.
language_cooccurrence = over_responses(baskets.language_cooccurrence)
frequent_language_sets = over_responses(baskets.frequent_language_sets)
language_association_rules = over_responses(baskets.language_association_rules)
technology_clusters = over_responses(baskets.technology_clusters)


def codebook_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook metadata attached to every answer column of the response table."""
    answer_columns = [c for c in tables.responses(spark, data_dir).columns if c in ANSWER_COLUMNS]
    return profiles.codebook_column_map(tables.codebook(spark, data_dir), answer_columns)


def choice_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long token table (one row per selected label) and return it."""
    out = output_folder(spark, "choice_tokens", data_dir) + "/tokens"
    tables.write_table(profiles.choice_tokens(tables.responses(spark, data_dir)), out)
    return spark.read.parquet(out)


def attention_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside rows failing the attention item: failing rows go to a
    quarantine table, the others to the clean table; returns the per-country
    failure counts."""
    responses = tables.responses(spark, data_dir)
    folder = output_folder(spark, "attention_check", data_dir)
    failed = profiles.attention_failed(responses)
    tables.write_table(responses.filter(failed), folder + "/quarantine")
    tables.write_table(responses.filter(~failed | failed.isNull()), folder + "/clean")
    return profiles.attention_check_failures(responses)


def country_pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows whose dollar pay is far from their country's median to a
    review table and return them."""
    out = output_folder(spark, "country_pay_outliers", data_dir) + "/review"
    tables.write_table(pay.country_pay_outliers(tables.responses(spark, data_dir)), out)
    return spark.read.parquet(out)


def load_response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw upload files into typed response rows (written as a
    response table, refused records and files quarantined) and return the rows."""
    folder = output_folder(spark, "load_response_files", data_dir)
    paths = tables_jobs.load_uploads(spark, tables.upload_lines(spark, data_dir), folder)
    return spark.read.parquet(paths["responses"])


def upload_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload record the load refuses, with its reason, from the
    quarantine table of a load of its own."""
    folder = output_folder(spark, "upload_record_rejects", data_dir)
    paths = tables_jobs.load_uploads(spark, tables.upload_lines(spark, data_dir), folder)
    return spark.read.parquet(paths["rejects"]).select("file_name", "line_no", "reason", "fields")


def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current one-row-per-respondent table (and the counts of
    dropped repeats, superseded versions and NULL-id rows) and return it."""
    folder = output_folder(spark, "dedupe_responses", data_dir)
    paths = tables_jobs.write_current(tables.responses(spark, data_dir), folder)
    return spark.read.parquet(paths["current"])


def upsert_current_responses(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Build the current table from rows loaded before ``cutoff``, merge the
    rows loaded at or after it as one batch, and return the merged table.

    Without ``cutoff`` the midpoint of the load times is used.
    """
    responses = tables.responses(spark, data_dir)
    if cutoff is None:
        bounds = responses.agg(
            F.min(F.unix_micros("loaded_at")).alias("lo"), F.max(F.unix_micros("loaded_at")).alias("hi")
        ).first()
        mid = (bounds["lo"] + bounds["hi"]) // 2 if bounds["lo"] is not None else 0
        cutoff_col = F.timestamp_micros(F.lit(mid))
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    folder = output_folder(spark, "upsert_current_responses", data_dir)
    stored = tables_jobs.write_current(responses.filter(F.col("loaded_at") < cutoff_col), folder + "/v0")
    batch = responses.filter(F.col("loaded_at") >= cutoff_col)
    merged = tables_jobs.upsert(spark, stored["current"], batch, folder + "/v1")
    return spark.read.parquet(merged["current"])


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 standard reports over one snapshot of the response table,
    writing each result; returns the row count of every report."""
    folder = output_folder(spark, "run_all_reports", data_dir)
    return tables_jobs.run_reports(spark, tables.responses(spark, data_dir), folder)


def jobsat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the job-satisfaction classifier, save it and its held-out area under
    the ROC curve, and return a score for every current respondent."""
    folder = output_folder(spark, "jobsat_classifier", data_dir)
    scores, auc, _ = models.train_jobsat_classifier(tables.responses(spark, data_dir), folder + "/model")
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").parquet(folder + "/quality")
    tables.write_table(scores, folder + "/scores")
    return spark.read.parquet(folder + "/scores")


def pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dollar-pay model, save it and its held-out R-squared of log pay,
    and return a predicted pay for every current respondent."""
    folder = output_folder(spark, "pay_model", data_dir)
    pred, r2, _ = models.train_pay_model(tables.responses(spark, data_dir), folder + "/model")
    spark.createDataFrame([(float(r2),)], "held_out_r2 double").write.mode("overwrite").parquet(folder + "/quality")
    tables.write_table(pred, folder + "/predictions")
    return spark.read.parquet(folder + "/predictions")


def language_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five languages to every current respondent; save the model's weights
    and its held-out quality beside that of the languages most wanted."""
    folder = output_folder(spark, "language_recommendations", data_dir)
    found, model, quality = recommendations.recommend_languages(tables.responses(spark, data_dir))
    tables.write_table(model.table(spark), folder + "/model")
    tables.write_table(spark.createDataFrame([tuple(quality.values())], "held_out double, most_wanted double"), folder + "/quality")
    tables.write_table(found, folder + "/recommendations")
    return spark.read.parquet(folder + "/recommendations")


def respondent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every respondent's answers with the time they were valid, and return them."""
    folder = output_folder(spark, "respondent_history", data_dir)
    tables.write_table(history.respondent_history(tables.responses(spark, data_dir)), folder + "/history")
    return spark.read.parquet(folder + "/history")


def crosstab_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table book, every question's answers by respondent group, and return it."""
    folder = output_folder(spark, "crosstab_book", data_dir)
    tables.write_table(crosstabs.crosstab_book(tables.responses(spark, data_dir)), folder + "/book")
    return spark.read.parquet(folder + "/book")


def fill_in_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every current respondent's professional experience, answered or filled in,
    and the held-out error beside that of the age medians; return the former."""
    folder = output_folder(spark, "fill_in_experience", data_dir)
    filled, quality = experience.fill_in_experience(tables.responses(spark, data_dir))
    tables.write_table(quality, folder + "/quality")
    tables.write_table(filled, folder + "/experience")
    return spark.read.parquet(folder + "/experience")


def pay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usual pay for every country, role and experience as a lookup table,
    with the model and its held-out quality beside it; return the table."""
    folder = output_folder(spark, "pay_ranges", data_dir)
    ranges, quality = usual_pay.pay_ranges(tables.responses(spark, data_dir), folder + "/model")
    tables.write_table(quality, folder + "/quality")
    tables.write_table(ranges, folder + "/ranges")
    return spark.read.parquet(folder + "/ranges")


country_pay_ranking = over_responses(pay_ranking.country_pay_ranking)


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current respondents by the technologies they use; save the
    model and memberships and return one descriptive row per segment."""
    folder = output_folder(spark, "respondent_segments", data_dir)
    members, profile, _ = models.segment_respondents(tables.responses(spark, data_dir), model_path=folder + "/model")
    tables.write_table(members, folder + "/members")
    tables.write_table(profile, folder + "/profile")
    return spark.read.parquet(folder + "/profile")


def segment_profiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current respondents into technology segments, save the model
    and memberships, and return each segment's share within every country."""
    folder = output_folder(spark, "segment_profiles_by_country", data_dir)
    members, _, _ = models.segment_respondents(
        tables.responses(spark, data_dir), model_path=folder + "/model", keep=("country",)
    )
    tables.write_table(members, folder + "/members")
    mix = models.segment_mix_by_country(spark.read.parquet(folder + "/members"))
    tables.write_table(mix, folder + "/mix")
    return spark.read.parquet(folder + "/mix")


normalized_responses = over_responses(profiles.normalized_responses)


def top_countries_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most responses."""
    return reports.top_countries(tables.responses(spark, data_dir), k=10)


def response_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the answers as CSV, load the export back with the declared
    schema and store it; returns the stored rows, equal to the answers."""
    folder = output_folder(spark, "response_csv_round_trip", data_dir)
    answers = tables.responses(spark, data_dir).select(*ANSWERS_SCHEMA.names)
    csv_files.write_csv_export(answers, folder + "/export")
    stored = csv_files.save_responses(
        csv_files.read_response_csv(spark, folder + "/export"), folder + "/stored", mode="overwrite"
    )
    return spark.read.parquet(stored)


def codebook_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the codebook as CSV and read it back with its declared schema."""
    folder = output_folder(spark, "codebook_csv_round_trip", data_dir)
    csv_files.write_csv_export(tables.codebook(spark, data_dir), folder + "/export")
    return csv_files.read_codebook_csv(spark, folder + "/export")


question_associations = over_responses(associations.question_associations)
technology_migration = over_responses(associations.technology_migration)


def _write_waves(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """All waves in one table, written to the folder of ``job``."""
    combined = waves.combine_waves(
        tables.read_table(spark, data_dir, "past_responses"),
        tables.responses(spark, data_dir),
        tables.read_table(spark, data_dir, "label_changes"),
    )
    return spark.read.parquet(tables.write_table(combined, output_folder(spark, job, data_dir) + "/waves"))


def combine_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all waves' answers as one table under today's technology names and
    return it."""
    return _write_waves(spark, data_dir, "combine_waves")


def technology_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every technology, and the wish to use it, in each wave."""
    return waves.technology_trends(_write_waves(spark, data_dir, "technology_trends"))


def copied_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows of respondents with nearly the same technology answers to a
    review table and return the pairs."""
    folder = output_folder(spark, "copied_questionnaires", data_dir)
    combined = _write_waves(spark, data_dir, "copied_questionnaires")
    pairs = spark.read.parquet(tables.write_table(waves.copied_questionnaires(combined), folder + "/pairs"))
    tables.write_table(waves.rows_of_copies(combined, pairs), folder + "/review")
    return pairs


def wave_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earlier waves' rows with weights that give each wave today's mix
    of respondents; returns the weights."""
    folder = output_folder(spark, "wave_weights", data_dir)
    past = tables.read_table(spark, data_dir, "past_responses")
    weights = waves.wave_weights(past, tables.responses(spark, data_dir))
    weights = spark.read.parquet(tables.write_table(weights, folder + "/weights"))
    tables.write_table(waves.weighted_rows(past, weights), folder + "/rows")
    return weights


def like_for_like_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of pay from wave to wave in each country, as it is and within roles."""
    return waves.like_for_like_pay(tables.read_table(spark, data_dir, "past_responses"), tables.responses(spark, data_dir))


def public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current responses for publication, and how many rows each stage
    released or withheld; returns the published rows."""
    folder = output_folder(spark, "public_release", data_dir)
    released, report = release.public_release(tables.responses(spark, data_dir))
    tables.write_table(report, folder + "/report")
    return spark.read.parquet(tables.write_table(released, folder + "/answers"))


def load_full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored full-width export files into typed rows of all 114 columns,
    written as a table; refused records go to a quarantine table beside it."""
    folder = output_folder(spark, "load_full_export", data_dir)
    lines = tables.read_table(spark, data_dir, "export_lines")
    return spark.read.parquet(tables_jobs.load_uploads(spark, lines, folder, EXPORT_SCHEMA)["responses"])


def job_attribute_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that each developer role gives to the attributes of a job; answers
    that don't add up go to a review table."""
    folder = output_folder(spark, "job_attribute_points", data_dir)
    lines = tables.read_table(spark, data_dir, "export_lines")
    export = spark.read.parquet(tables_jobs.load_uploads(spark, lines, folder, EXPORT_SCHEMA)["responses"])
    tables.write_table(job_points.faulty_shares(export), folder + "/review")
    return job_points.job_attribute_points(export, tables.codebook(spark, data_dir))


def response_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the answers as a new table of the session catalog, with its files in
    the shared work folder, and read it back by name."""
    name = f"answers_{uuid.uuid4().hex}"
    saved = csv_files.save_responses_table(
        tables.responses(spark, data_dir), "canvass", name, path=output_folder(spark, "response_catalog_table", data_dir) + f"/{name}"
    )
    return spark.table(saved)
