-- with: failed_requests
SELECT * FROM failed_requests
