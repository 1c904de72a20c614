"""Product analytics: sales rankings, pricing and market basket analysis."""
