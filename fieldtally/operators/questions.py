"""Resolve questions to columns in a multi-form table, where each form may name a question differently or omit it.

Question names are external input, so they are never interpolated into SQL text, where Spark would expand `${...}`
even inside backticks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import as_number
from fieldtally.functions.text import trim_to_null, named
from fieldtally.functions.times import as_time
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.reshape import union_by_name
from fieldtally.session import materialize
from fieldtally.settings import STANDARD_QUESTIONS
from fieldtally.sources.schemas import OTHER_ANSWERS, SUBMISSION_KEY

ROW_COUNT_COL = "_rows"


class QuestionResolver:
    """Build column expressions over `submissions` from case-insensitive question names that may be missing.

    An answer is stored in its own column or in the `OTHER_ANSWERS` map. A form *asks* a question if any of its rows
    has a non-null answer. Expressions that depend on this require the presence flags from `layout` to be joined first.
    """

    def __init__(self, submissions: DataFrame):
        self._submissions = submissions
        self._spellings = {name.lower(): name for name in submissions.columns}

    def present(self, names: Iterable[str]) -> list[str]:
        """Return the `names` that the table may have answers for, using the table's casing."""
        has_other_answers = OTHER_ANSWERS in self._spellings
        return [
            self._spellings.get(name, name)
            for name in dict.fromkeys(map(str.lower, names))
            if name in self._spellings
            or (has_other_answers and name not in STANDARD_QUESTIONS)
        ]

    def __getitem__(self, name: str) -> Column:
        """Return the raw answer as a string, or null if no form has the question."""
        if name.lower() in self._spellings:
            return named(self._spellings[name.lower()]).cast("string")
        return (
            F.col(OTHER_ANSWERS)[name.lower()]
            if self.present([name])
            else _null_answer()
        )

    def number(self, name: str) -> Column:
        """Return the answer as a double, or null if it is not a plain number."""
        return self._parsed(name, as_number)

    def time(self, name: str) -> Column:
        """Return the answer as a timestamp, or null if it cannot be parsed."""
        return self._parsed(name, as_time)

    def first_answered(self, names: Iterable[str]) -> Column:
        """Return the row's first non-blank answer among `names`, trimmed."""
        return F.coalesce(
            *(trim_to_null(self[name]) for name in self.present(names)), _null_answer()
        )

    def first_asked(self, names: Iterable[str]) -> Column:
        """Return the raw answer, even if null, to the first of `names` that the row's form asks."""
        answer = _null_answer()
        for name in reversed(self.present(names)):
            answer = F.when(named(_presence_column_name(name)), self[name]).otherwise(
                answer
            )
        return answer

    def asks_any(self, names: Iterable[str]) -> Column:
        """Return whether the row's form asks any of `names`."""
        return reduce(
            operator.or_,
            [named(_presence_column_name(name)) for name in self.present(names)]
            or [F.lit(False)],
        )

    def layout(self, names: Iterable[str]) -> DataFrame:
        """Return one row per form, with presence flags indicating which of `names` it asks."""
        return self.counted_layout(names).drop(ROW_COUNT_COL)

    def counted_layout(self, names: Iterable[str]) -> DataFrame:
        """Return the `layout` with each form's row count in `ROW_COUNT_COL`."""
        presence_flags = (
            (F.count(self[name]) > 0).alias(_presence_column_name(name))
            for name in self.present(names)
        )
        return self._submissions.groupBy("form_id").agg(
            F.count("*").alias(ROW_COUNT_COL), *presence_flags
        )

    def without_layout(self, names: Iterable[str]) -> list[str]:
        """Return the `names` whose presence flags have not been joined to the submissions yet."""
        return [
            name
            for name in self.present(names)
            if _presence_column_name(name) not in self._spellings
        ]

    def with_layout(self, names: Iterable[str]) -> DataFrame:
        """Return the submissions with per-form presence flags for `names`, joining any that are missing."""
        missing = self.without_layout(names)
        return (
            join_lookup(
                self._submissions, materialize(self.layout(missing)), ["form_id"]
            )
            if missing
            else self._submissions
        )

    def narrowed(
        self,
        text_questions: Iterable[str],
        numeric_questions: Iterable[str],
        time_questions: Iterable[str],
    ) -> DataFrame:
        """Select the keys, any presence flags and the given answers, pre-parsing numbers and timestamps for reuse."""
        return self._submissions.select(
            *SUBMISSION_KEY,
            *(
                named(name)
                for name in self._spellings
                if name.startswith(_presence_column_name(""))
            ),
            *(self[name].alias(name) for name in self.present(text_questions)),
            *(
                self.number(name).alias(_parsed_column_name(name, as_number))
                for name in self.present(numeric_questions)
            ),
            *(
                self.time(name).alias(_parsed_column_name(name, as_time))
                for name in self.present(time_questions)
            ),
        )

    def _parsed(self, name: str, parse: Callable[[Column], Column]) -> Column:
        parsed_col = _parsed_column_name(name, parse)
        return named(parsed_col) if parsed_col in self._spellings else parse(self[name])


def union_form_tables(
    tables: Mapping[str, DataFrame], layout_questions: Iterable[str] = ()
) -> DataFrame:
    """Union per-form tables, keyed by form ID, into the `submissions` schema. Their key column may be named `KEY`.

    Presence flags for `layout_questions` are true if the form's table has the column, even if all its values are null.
    """
    all_columns = {name.lower() for table in tables.values() for name in table.columns}
    layout_columns = [
        name
        for name in dict.fromkeys(map(str.lower, layout_questions))
        if name in all_columns
    ]

    def normalize_form_table(form_id: str, table: DataFrame) -> DataFrame:
        questions = QuestionResolver(table)
        system_columns = {
            "form_id": F.lit(form_id),
            "submission_uuid": questions.first_answered(["submission_uuid", "key"]),
            "review_status": questions["review_status"],
            "updated_at": F.coalesce(
                *questions.present(["updated_at"]), F.lit(None)
            ).try_cast("timestamp"),
        }
        answers = {
            name.lower(): questions[name]
            for name in table.columns
            if name.lower() not in (*system_columns, "key")
        }
        presence_flags = {
            _presence_column_name(name): F.lit(name in answers)
            for name in layout_columns
        }
        return table.select(
            *(
                value.alias(name)
                for name, value in (system_columns | answers | presence_flags).items()
            )
        )

    return union_by_name(
        normalize_form_table(form_id, table) for form_id, table in tables.items()
    )


def _presence_column_name(name: str) -> str:
    return f"_asks_{name.lower()}"


def _parsed_column_name(name: str, parse: Callable) -> str:
    return f"_{name.lower()}_{parse.__name__}"


def _null_answer() -> Column:
    return F.lit(None).cast("string")
