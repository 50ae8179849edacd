SELECT '101' AS pId
