WITH @users
SELECT * FROM parsed_users
