"""Column layout of the response table and its codebook.

The response table has one row per submitted questionnaire: ``response_id``,
52 answer columns stored as text (in upload-file order) and two timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 52 answer columns, in the order of the upload files (after ResponseId).
ANSWER_COLUMNS = [
    "main_branch", "age", "employment", "remote_work", "attention_check",
    "coding_activities", "ed_level", "learn_code", "learn_code_online", "tech_doc",
    "years_code", "years_code_pro", "dev_type", "org_size", "purchase_influence",
    "country", "currency", "comp_total",
    "language_have_worked_with", "language_want_to_work_with", "language_admired",
    "database_have_worked_with", "database_want_to_work_with", "database_admired",
    "platform_have_worked_with", "platform_want_to_work_with", "platform_admired",
    "webframe_have_worked_with", "webframe_want_to_work_with", "webframe_admired",
    "embedded_have_worked_with", "misc_tech_have_worked_with", "tools_tech_have_worked_with",
    "new_collab_tools_have_worked_with", "new_collab_tools_want_to_work_with",
    "new_collab_tools_admired",
    "op_sys_personal_use", "op_sys_professional_use",
    "ai_search_dev_have_worked_with", "ai_search_dev_want_to_work_with", "ai_search_dev_admired",
    "so_visit_freq", "so_account", "ai_select", "ai_sent", "ai_threat", "work_exp",
    "industry", "survey_length", "survey_ease", "converted_comp_yearly", "job_sat",
]

#: The nine attributes of a job that share out 100 satisfaction points.
JOB_POINT_ITEMS = [1, 4, 5, 6, 7, 8, 9, 10, 11]
JOB_POINT_COLUMNS = [f"job_sat_points_{i}" for i in JOB_POINT_ITEMS]

# All 113 answer columns of the questionnaire's public export, in file order
# (after ResponseId).
EXPORT_COLUMNS = [
    "main_branch", "age", "employment", "remote_work", "attention_check",
    "coding_activities", "ed_level", "learn_code", "learn_code_online", "tech_doc",
    "years_code", "years_code_pro", "dev_type", "org_size", "purchase_influence",
    "buy_new_tool", "build_vs_buy", "tech_endorse", "country", "currency", "comp_total",
    "language_have_worked_with", "language_want_to_work_with", "language_admired",
    "database_have_worked_with", "database_want_to_work_with", "database_admired",
    "platform_have_worked_with", "platform_want_to_work_with", "platform_admired",
    "webframe_have_worked_with", "webframe_want_to_work_with", "webframe_admired",
    "embedded_have_worked_with", "embedded_want_to_work_with", "embedded_admired",
    "misc_tech_have_worked_with", "misc_tech_want_to_work_with", "misc_tech_admired",
    "tools_tech_have_worked_with", "tools_tech_want_to_work_with", "tools_tech_admired",
    "new_collab_tools_have_worked_with", "new_collab_tools_want_to_work_with",
    "new_collab_tools_admired",
    "op_sys_personal_use", "op_sys_professional_use",
    "office_stack_async_have_worked_with", "office_stack_async_want_to_work_with",
    "office_stack_async_admired",
    "office_stack_sync_have_worked_with", "office_stack_sync_want_to_work_with",
    "office_stack_sync_admired",
    "ai_search_dev_have_worked_with", "ai_search_dev_want_to_work_with", "ai_search_dev_admired",
    "new_so_sites", "so_visit_freq", "so_account", "so_part_freq", "so_how", "so_comm",
    "ai_select", "ai_sent", "ai_ben", "ai_acc", "ai_complex",
    "ai_tool_currently_using", "ai_tool_interested_in_using", "ai_tool_not_interested_in_using",
    "ai_next_much_more_integrated", "ai_next_no_change", "ai_next_more_integrated",
    "ai_next_less_integrated", "ai_next_much_less_integrated",
    "ai_threat", "ai_ethics", "ai_challenges", "t_branch", "ic_or_pm", "work_exp",
    *(f"knowledge_{i}" for i in range(1, 10)),
    *(f"frequency_{i}" for i in range(1, 4)),
    "time_searching", "time_answering", "frustration",
    "professional_tech", "professional_cloud", "professional_question", "industry",
    *JOB_POINT_COLUMNS,
    "survey_length", "survey_ease", "converted_comp_yearly", "job_sat",
]

TIME_COLUMNS = ["submitted_at", "loaded_at"]

RESPONSE_COLUMNS = ["response_id", *ANSWER_COLUMNS, *TIME_COLUMNS]

# Multi-select questions: cells hold labels joined by ';'.  Declared
# explicitly because the codebook's selector does not reliably tell them.
MULTI_SELECT_COLUMNS = [
    "employment", "coding_activities", "learn_code", "learn_code_online", "tech_doc",
    "dev_type",
    "language_have_worked_with", "language_want_to_work_with", "language_admired",
    "database_have_worked_with", "database_want_to_work_with", "database_admired",
    "platform_have_worked_with", "platform_want_to_work_with", "platform_admired",
    "webframe_have_worked_with", "webframe_want_to_work_with", "webframe_admired",
    "embedded_have_worked_with", "misc_tech_have_worked_with", "tools_tech_have_worked_with",
    "new_collab_tools_have_worked_with", "new_collab_tools_want_to_work_with",
    "new_collab_tools_admired",
    "ai_search_dev_have_worked_with", "ai_search_dev_want_to_work_with", "ai_search_dev_admired",
    "op_sys_personal_use", "op_sys_professional_use",
]

# Technology matrix questions: family name -> column prefix.  Each family has
# _have_worked_with, _want_to_work_with and _admired columns.
MATRIX_FAMILIES = {
    "Language": "language",
    "Database": "database",
    "Platform": "platform",
    "Webframe": "webframe",
    "NEWCollabTools": "new_collab_tools",
    "AISearchDev": "ai_search_dev",
}

HAVE_WORKED_WITH_COLUMNS = [c for c in ANSWER_COLUMNS if c.endswith("_have_worked_with")]

# The eight "used last year" columns joined into a whole technology stack.
STACK_COLUMNS = [
    "language_have_worked_with", "database_have_worked_with", "webframe_have_worked_with",
    "tools_tech_have_worked_with", "platform_have_worked_with", "embedded_have_worked_with",
    "misc_tech_have_worked_with", "ai_search_dev_have_worked_with",
]

ANSWERS_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ANSWER_COLUMNS]
)

EXPORT_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
)

RESPONSES_SCHEMA = T.StructType(
    ANSWERS_SCHEMA.fields
    + [T.StructField(c, T.TimestampType(), True) for c in TIME_COLUMNS]
)

CODEBOOK_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True)
     for c in ("qid", "qname", "question", "force_resp", "type", "selector")]
)

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])
