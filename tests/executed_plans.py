"""Capture the executed plans of all Spark actions in a code block from the SQL status store."""

from contextlib import contextmanager
from functools import cached_property

from tests.helpers import configured


class PlanNode:
    """An operator in the final physical plan."""

    def __init__(self, node, values):
        self._node, self._values = node, values
        self.name = node.name()
        self.description = node.desc()

    @cached_property
    def metrics(self):
        return {
            m.name(): self._values.get(m.accumulatorId())
            for m in _scala_seq_to_list(self._node.metrics())
        }


class ExecutedPlans:
    def __init__(self):
        self.nodes = []

    def named(self, substring):
        return [node for node in self.nodes if substring in node.name]

    def scans(self, substring):
        return [node for node in self.named("Scan") if substring in node.description]

    def shuffles(self):
        return [node for node in self.nodes if node.name == "Exchange"]


@contextmanager
def executed(spark):
    """Yield an ``ExecutedPlans`` instance that is populated when the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans = ExecutedPlans()
    previous_id = get_latest_execution_id()
    with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        yield plans
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        values = {
            entry._1(): entry._2()
            for entry in _scala_seq_to_list(
                status_store.executionMetrics(execution_id).toSeq()
            )
        }
        plans.nodes += [
            PlanNode(node, values)
            for node in _scala_seq_to_list(
                status_store.planGraph(execution_id).allNodes()
            )
        ]


def _scala_seq_to_list(sequence):
    return [sequence.apply(index) for index in range(sequence.size())]
