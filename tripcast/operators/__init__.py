"""DataFrame -> DataFrame transformations: cleaning, weather, star schema,
reports, analytics, approximate statistics, demand table and model."""
