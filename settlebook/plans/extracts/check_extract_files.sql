SELECT file_name, verdict, details, bad_details, bad_fields FROM verdicts
