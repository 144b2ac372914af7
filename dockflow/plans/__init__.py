"""Domain plans: staging views, marts, dimensions, analyses, data tests and jobs over the
station and weather tables."""
