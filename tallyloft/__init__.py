"""Product analytics and idempotent warehouse loads on PySpark."""
