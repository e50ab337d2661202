"""Analytics reports over the ping archive, registry tables and fact table."""
