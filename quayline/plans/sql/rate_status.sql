SELECT response_id, fetched_at, status, if(status = 'ok', len(codes), NULL)::INT AS rate_count FROM judged_responses
