"""Record linkage: group interviews that are transitively connected by shared phone numbers and respondent ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import extract_digits
from fieldtally.operators.components import connected_components
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import with_computed_columns
from fieldtally.session import materialize
from fieldtally.settings import FIELD_NAMES, PLACEHOLDERS, FieldNames
from fieldtally.sources.schemas import SUBMISSION_KEY

_MIN_PHONE_DIGITS = 7


def find_linked_groups(
    submissions: DataFrame, names: FieldNames = FIELD_NAMES
) -> DataFrame:
    """Return each submission linked to another, with its group's minimum submission key and `group_size`.

    Phones link submissions across forms, respondent ids only within a form. The graph's nodes are phones rather
    than submissions: each id maps to its minimum phone (`anchor`), and only ids with multiple phones add edges. A
    phone shared by a million interviews is therefore a single node, and most of the data never enters the graph.
    """
    questions = QuestionResolver(submissions)
    phone = F.col("phone")
    is_valid_phone = (F.length(phone) >= _MIN_PHONE_DIGITS) & ~phone.isin(*PLACEHOLDERS)
    normalized = with_computed_columns(
        submissions,
        phone=extract_digits(questions.first_answered(names.phone)),
        respondent_id=F.lower(questions.first_answered(names.respondent_id)),
    )
    contacts = normalized.select(
        *SUBMISSION_KEY, F.when(is_valid_phone, phone).alias("phone"), "respondent_id"
    )
    contacts = materialize(
        contacts.dropna(how="all", subset=["phone", "respondent_id"])
    )

    respondent_key = ["form_id", "respondent_id"]
    complete_contacts = contacts.dropna()
    anchors = materialize(
        complete_contacts.groupBy(*respondent_key).agg(
            F.min(phone).alias("anchor"), F.max(phone).alias("last")
        )
    )
    edges = join_lookup(
        complete_contacts,
        anchors.filter(F.col("anchor") != F.col("last")),
        respondent_key,
    )
    components = connected_components(
        edges.select(phone.alias("left"), F.col("anchor").alias("right"))
    )

    # An id with no associated phone becomes its own node. JSON encoding prevents collisions with phone numbers.
    respondent_node = F.to_json(F.array(*respondent_key))
    id_only_contacts = join_lookup(
        contacts.filter(phone.isNull()), anchors.drop("last"), respondent_key, "left"
    )
    nodes = (
        contacts.filter(phone.isNotNull())
        .select(*SUBMISSION_KEY, phone.alias("node"))
        .union(
            id_only_contacts.select(
                *SUBMISSION_KEY, F.coalesce("anchor", respondent_node)
            )
        )
    )
    labelled = join_lookup(nodes, components, ["node"], "left")
    members = materialize(
        labelled.select(*SUBMISSION_KEY, F.coalesce("component", "node").alias("group"))
    )
    min_key = F.min(F.struct(*SUBMISSION_KEY)).alias("least")
    groups = members.groupBy("group").agg(min_key, F.count("*").alias("group_size"))
    return join_lookup(
        members, materialize(groups.filter(F.col("group_size") > 1)), ["group"]
    ).select(
        *SUBMISSION_KEY,
        F.col("least.form_id").alias("group_form_id"),
        F.col("least.submission_uuid").alias("group_uuid"),
        "group_size",
    )
