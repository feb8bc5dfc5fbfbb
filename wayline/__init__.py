"""wayline: per-user behaviour features, purchase scoring and pose-dataset jobs on Spark.

Every public function takes and returns DataFrames (or writes tables), so each job is a
Spark plan that Catalyst optimises and the cluster executes; nothing is collected to the
driver except small fitted vocabularies, anchors and model parameters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "keypoints", "models"]
