nullif(${trimmed: ${null_if_token: $value}}, '')
