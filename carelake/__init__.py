"""carelake: Spark jobs for hospital encounter deliveries and facility quality reports."""
