SELECT DISTINCT * FROM user_master
