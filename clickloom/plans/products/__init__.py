"""Product analytics: popularity, co-purchases, co-views and the click graph."""
