"""Feed and warehouse analytics: data quality, marts, fraud patterns and identity graphs."""
