"""A persistent action-value table with incremental merges that handle late and duplicate steps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.action_values import (
    STATE_KEY,
    prepare_learning_steps,
    replay_steps,
    compute_state_updates,
)
from foldwise.sources.outputs import BucketedLog, UpsertTable, get_next_version


@dataclass(frozen=True)
class ActionValueStore:
    """A folder of three tables, each of which gets one new version per merge.

    ``states`` is the state table. ``steps`` retains the step history, because a late step changes the
    weight of rewards that were already applied. ``spans`` indexes the trial range per agent in each version
    of ``steps``, so a merge reads history only as far back as its late steps require. All three are
    bucketed by agent, and a merge reads only the buckets of the agents in its batch.
    """

    folder: str

    @property
    def _states(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/states", STATE_KEY)

    def merge(self, steps: DataFrame, agents: DataFrame) -> int:
        """Merge a batch of steps and return the new version.

        A merge is committed once ``states`` is written. Steps logged by an interrupted merge are picked up by
        the next one, and merging the same steps again is idempotent.
        """
        spark = steps.sparkSession
        version = get_next_version(steps.sparkSession, self._states.folder)
        step_log, index = (
            BucketedLog(f"{self.folder}/{name}", "agent_id")
            for name in ("steps", "spans")
        )
        step_log.append(prepare_learning_steps(steps, agents), version)
        new_steps = step_log.read(spark, [version])
        span_exprs = (
            F.min("trial").alias("first"),
            F.max("trial").alias("last"),
            F.lit(version).alias("edition"),
        )
        index.append(new_steps.groupBy("agent_id").agg(*span_exprs), version)
        if version == 0:
            updates = replay_steps(new_steps.distinct())
        else:
            spans = index.read(spark, [version]).select("agent_id", "first")
            buckets = index.buckets_of(spans)
            prior_spans = (
                index.read(spark, range(version), buckets)
                .drop("first")
                .join(spans, "agent_id")
            )
            replay_versions = {
                v
                for (v,) in prior_spans.filter("last >= first")
                .select("edition")
                .distinct()
                .collect()
            }
            affected_states = self._states.read(
                spark, only=new_steps.select(*STATE_KEY).distinct()
            )
            updates = compute_state_updates(
                affected_states,
                step_log.read(spark, replay_versions, buckets),
                new_steps,
            )
        self._states.upsert(updates, version)
        return version

    def states(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Read the state table as of ``version``, defaulting to the latest."""
        return self._states.read(spark, version)
