"""Plan capacity-limited drives over large tables with Spark."""
